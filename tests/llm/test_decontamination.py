"""Tests for benchmark decontamination, checked against brute-force alignment of every passage with every text."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from shoptide.llm import queries
from shoptide.llm.decontamination import MatchRule, drop_contaminated, with_leaks
from shoptide.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id LONG, text STRING")


def normalize_text(text: str | None) -> str:
    return re.sub(
        " +",
        " ",
        "".join(char.lower()[0] if char.isalnum() else " " for char in text or ""),
    )


def min_edit_distance(item: str, text: str | None, rule: MatchRule) -> int | None:
    """Return the smallest edit distance of any passage of ``item`` that matches ``text``, or None.

    The cost matrix has one row per passage offset. Passages grow one character at a time and are aligned
    with the whole text.
    """
    item = normalize_text(item).strip()
    if len(item) < rule.least_chars:
        lines = re.split("[\r\n]", text or "")
        candidates = (
            " ".join(lines[start:stop])
            for start, stop in combinations(range(len(lines) + 1), 2)
        )
        return (
            0
            if item
            and any(
                normalize_text(candidate).strip() == item for candidate in candidates
            )
            else None
        )
    item_codes, text_codes = (
        np.array([ord(char) for char in string], np.int32)
        for string in (item, normalize_text(text))
    )
    positions = np.arange(len(text_codes) + 1, dtype=np.int32)
    cost = np.zeros((len(item), len(positions)), np.int32)
    for length in range(1, len(item) + 1):
        cost = cost[: len(item) + 1 - length]
        mismatches = text_codes != item_codes[length - 1 :, None]
        cost = np.hstack(
            [cost[:, :1] + 1, np.minimum(cost[:, 1:] + 1, cost[:, :-1] + mismatches)]
        )
        cost = np.minimum.accumulate(cost - positions, axis=1) + positions
        if (edits := cost.min()) > rule.edit_rate * len(item):
            break
        if (
            length >= min(len(item), rule.passage_chars)
            and edits <= rule.edit_rate * length
        ):
            return edits
    return None


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "rule, block_chars",
    [
        (MatchRule(), 10**6),
        (MatchRule(), 400),
        (MatchRule(40, 0.25, 8), 10**6),
        (MatchRule(30, 0), 10**6),
    ],
)
def test_leaks_match_brute_force_alignment(spark, rule, block_chars):
    rng = Random(5)
    items = [
        generate_text(rng, num_words) for num_words in (1, 2, 4, 5, 8, 14, 16, 30, 60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        items[5][:45],
        items[5][45:],
        items[6].upper().replace(" ", ",\n"),
    ]
    for _ in range(150):
        item = rng.choice(items[1:])
        edited_item = apply_random_edits(
            item, rng.randint(0, int(len(item) * (1.8 * rule.edit_rate + 0.02))), rng
        )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 20))} {edited_item} {generate_text(rng, rng.randint(0, 20))}".strip()
        )
    rows = collect_by_doc_id(
        with_leaks(
            documents(spark, texts),
            create_benchmark_df(spark, list(enumerate(items))),
            rule,
            block_chars,
        )
    )
    for doc_id, text in enumerate(texts):
        expected = {
            item_id: min_edit_distance(item, text, rule)
            for item_id, item in enumerate(items)
        }
        assert [(leak.item_id, leak.edits) for leak in rows[doc_id].leaks] == [
            (item_id, edits) for item_id, edits in expected.items() if edits is not None
        ]
        for leak in rows[doc_id].leaks:
            assert (
                min_edit_distance(
                    items[leak.item_id], text[leak.start : leak.end], rule
                )
                == leak.edits
            )


def test_detects_partial_quote_at_every_offset(spark):
    item = generate_text(Random(7), 200)
    quotes = [item[offset : offset + 60] for offset in range(len(item) - 59)]
    rows = collect_by_doc_id(
        with_leaks(
            documents(spark, [f"000{quote}000" for quote in quotes]),
            create_benchmark_df(spark, [(1, item)]),
        )
    )
    assert [rows[offset].leaks for offset in range(len(quotes))] == [
        [(1, 3, 63, 0)]
    ] * len(quotes)


def test_fuzzy_matches_partial_quotes_of_varying_length(spark):
    # The edits are synthetic. In the first text they are too dense for any passage under 90 characters to match.
    rng = Random(8)
    item = generate_text(rng, 30)
    texts = [f"{item[:44]}{'0' * 9}{item[53:96]}"]
    for offset in range(len(item) - 50):
        quote = apply_random_edits(
            item[offset : offset + rng.randint(50, 130)], rng.randint(0, 18), rng
        )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 3))}{quote}{generate_text(rng, rng.randint(0, 3))}"
        )
    rows = collect_by_doc_id(
        with_leaks(documents(spark, texts), create_benchmark_df(spark, [(1, item)]))
    )
    distances = [
        rows[doc_id].leaks[0].edits if rows[doc_id].leaks else None
        for doc_id in range(len(texts))
    ]
    assert (
        distances == [min_edit_distance(item, text, MatchRule()) for text in texts]
        and distances[0] == 9
        and None in distances
    )


def test_short_items_match_only_whole_lines_and_blank_items_warn(spark):
    # The questions are synthetic.
    items = create_benchmark_df(
        spark,
        [
            (1, "哪条河最长？"),
            (2, "yes"),
            (3, "2 + 2?\n4"),
            (4, "?!"),
            (5, None),
            (6, "YES"),
        ],
    )
    texts = ["哪条河最长？", "😀\r\n 哪条河最长?\r\nmore", "Yes.\nyes", "yes we can"]
    texts += ["sum\n2+2\n\n4", "2 2", "4", "?!", None]
    with pytest.warns(UserWarning, match="not searched for: 2"):
        rows = collect_by_doc_id(with_leaks(documents(spark, texts), items))
    expected = [
        [(1, 0, 5, 0)],
        [(1, 4, 9, 0)],
        [(2, 0, 3, 0), (6, 0, 3, 0)],
        [],
        [(3, 4, 10, 0)],
        [],
        [],
        [],
        [],
    ]
    assert [rows[doc_id].leaks for doc_id in range(len(texts))] == expected


def test_handles_long_or_repetitive_texts_and_edge_case_items(spark):
    rng = Random(6)
    item = generate_text(rng, 10)
    filler = generate_text(rng, 200_000)
    items = create_benchmark_df(
        spark,
        [(1, item), (1, item), (None, "ha " * 20), (3, None), (4, ""), (5, "?!" * 50)],
    )
    rows = collect_by_doc_id(
        with_leaks(
            documents(
                spark, [f"😀 {filler} {item} {item}", "ha " * 100_000, "?!" * 50]
            ),
            items,
        )
    )
    assert rows[0].leaks == [(1, len(filler) + 3, len(filler) + 3 + len(item), 0)]
    assert rows[1].leaks == [(None, 0, 59, 0)] and rows[2].leaks == []


def test_multiple_blocks_avoid_collecting_text_and_extra_scans(spark, monkeypatch):
    items = [generate_text(Random(seed), 20) for seed in range(12)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, items).mapInArrow(count_rows, "doc_id LONG, text STRING")
    with monkeypatch.context() as patch:
        for method in ("collect", "toLocalIterator"):
            fetch = getattr(type(docs), method)

            def guarded_fetch(df, *args, fetch=fetch, **kwargs):
                assert "string" not in df.schema.simpleString()
                return fetch(df, *args, **kwargs)

            patch.setattr(type(docs), method, guarded_fetch)
        leaks_df = with_leaks(
            docs, create_benchmark_df(spark, list(enumerate(items))), block_chars=200
        )
    rows = collect_by_doc_id(leaks_df)
    assert all(
        rows[item_id].leaks == [(item_id, 0, len(item), 0)]
        for item_id, item in enumerate(items)
    )
    assert rows_read.value <= 2 * len(items)


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_report_on_sample_data(spark, sample_dir):
    items = read_table(spark, sample_dir, "benchmark").collect()
    rows = collect_by_doc_id(queries.benchmark_leaks(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        leaked_ids = {leak.item_id for leak in rows[doc.doc_id].leaks}
        assert leaked_ids >= {item_id for item_id, item in items if item in doc.text}
        assert all(
            min_edit_distance(item, doc.text, MatchRule()) is not None
            for item_id, item in items
            if item_id in leaked_ids
        )
        assert rows[doc.doc_id].contaminated == bool(leaked_ids)
    assert any(row.contaminated for row in rows.values())
