"""Tests for both span deduplication methods against a brute-force sliding-window reference."""

from functools import partial
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptide.llm import queries, queries_sql
from shoptide.llm.passages import MAX_COPIES, Passage, find_shared_ranges
from shoptide.llm.substring_dedup import SuffixAutomaton, remove_repeated_substrings
from shoptide.llm.suffix_array_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
)

VARIANTS = {
    "automata": (remove_repeated_substrings, 20),
    "automata, nothing broadcast": (
        partial(remove_repeated_substrings, broadcast_words=0),
        7,
    ),
    "automata, little broadcast, crowds": (
        partial(remove_repeated_substrings, broadcast_words=300, most_copies=3),
        8,
    ),
    "suffix array": (remove_repeated_passages, 50),
    "suffix array, short repeats": (remove_repeated_passages, 9),
    "suffix array, crowds": (partial(remove_repeated_passages, most_copies=3), 2),
}


def generate_overlapping_corpus() -> dict[int, str | None]:
    rng = Random(1)
    passages = [generate_text(rng, size) for size in (7, 19, 20, 21, 49, 50, 51, 700)]
    texts = [
        " ".join(
            rng.choice([*passages, generate_text(rng, rng.randint(0, 30))])
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += [
        " ".join(word for word in texts[0].split() if rng.random() > 0.03)
        for _ in range(10)
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(5)]
    texts += [
        "la " * 200,
        "lo lu " * 20_000,
        "la li " * 90,
        texts[1].replace(" ", "\n\t"),
        texts[2],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 200_000)} {passages[-1]}",
    ]
    return dict(
        zip(
            rng.sample(
                [-(2**63), 2**63 - 2, 2**50, *range(-40, len(texts) - 43)], len(texts)
            ),
            texts,
        )
    )


def expected_kept_words(texts: dict, length: int) -> dict:
    seen, kept_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            removed_positions.update(
                range(start, start + length) if window in seen else ()
            )
            seen.add(window)
        kept_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return kept_words


@pytest.mark.parametrize("variant", VARIANTS)
def test_removes_all_but_first_occurrence(spark, with_siblings, variant):
    def check_variant(variant: str) -> None:
        (deduplicate, length), texts = VARIANTS[variant], generate_overlapping_corpus()
        rows = collect_by_doc_id(
            deduplicate(documents(spark.newSession(), texts), length)
        )
        for doc_id, expected in expected_kept_words(texts, length).items():
            words = split_words(texts[doc_id])
            row = rows[doc_id]
            assert (split_words(row.text), row.n_words, row.n_removed) == (
                expected,
                len(words),
                len(words) - len(expected),
            )
            for start, end in reversed(row.removed_spans):
                assert end - start >= length
                del words[start:end]
            assert words == expected

    with_siblings(check_variant)


@pytest.mark.parametrize(
    "remove", [remove_repeated_substrings, remove_repeated_passages]
)
def test_handles_duplicate_and_null_ids_and_preserves_whitespace(spark, remove):
    first_text, second_text = sorted(
        ["p q r s", "o p q r"], key=lambda text: xxh64_intdigest(text.encode(), seed=42)
    )
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na  b c\ty z\n"),
        (None, "a b c d"),
        (3, first_text),
        (3, second_text),
    ]
    result = remove(spark.createDataFrame(rows, "doc_id LONG, text STRING"), 3).select(
        "doc_id", "text", "n_removed"
    )
    actual = sorted(result.collect(), key=lambda row: (row.doc_id or 9, row.n_removed))
    assert actual[:4] == [
        (1, "a b c", 0),
        (1, "a b c", 0),
        (2, "x\n\ny z\n", 3),
        (3, first_text, 0),
    ]
    assert actual[4].n_removed == 3 and actual[5] == (None, "d", 3)


@pytest.mark.parametrize(
    "remove", [remove_repeated_substrings, remove_repeated_passages]
)
def test_null_id_texts_stay_distinct_on_checksum_collision(spark, remove):
    duplicate_text = "plumless b c"
    unique_text = "buckeroo b c"
    assert crc32(duplicate_text.encode()) == crc32(unique_text.encode())
    docs = spark.createDataFrame(
        [(1, duplicate_text), (None, duplicate_text), (None, unique_text)],
        "doc_id LONG, text STRING",
    )
    assert sorted(
        row.text for row in remove(docs, 3).filter("doc_id IS NULL").collect()
    ) == ["", unique_text]


@pytest.mark.parametrize("doc_id", [7, None])
def test_hot_doc_id_does_not_skew_shared_ranges(spark, doc_id):
    rng = Random(3)
    passages = [generate_text(rng, 40) for _ in range(300)]
    rows = [
        (doc_id, f"{prefix} {passage}")
        for passage in passages
        for prefix in ("once", "twice")
    ]
    ranges = find_shared_ranges(
        spark.createDataFrame(rows, "doc_id LONG, text STRING"), 20, MAX_COPIES
    )
    assert ranges.groupBy("home").count().agg(F.max("count")).first()[0] <= 4


def test_duplicate_rows_are_dropped_per_partition_before_shuffle(spark):
    docs = spark.range(0, 3000, 1, 3).select(
        F.lit(7).alias("doc_id"), F.lit(generate_text(Random(4), 60)).alias("text")
    )
    assert {
        row.copies for row in find_shared_ranges(docs, 20, MAX_COPIES).collect()
    } == {3}


def test_automaton_flags_previously_seen_windows():
    rng = Random(2)
    for length in (1, 2, 3, 5, 8) * 20:
        texts = [
            rng.choices([b"a", b"b", b"c"], [5, 3, 1], k=rng.randint(length, 40))
            for _ in range(4)
        ]
        passages = [
            Passage(n, 0, 0, len(t) - length + 1, 0, False, b" ".join(t))
            for n, t in enumerate(texts)
        ]
        automaton = SuffixAutomaton.of(passages)
        seen = set()
        assert len(automaton.moves) <= 2 * sum(len(text) + 1 for text in texts)
        for passage, words in zip(passages, texts):
            for start, is_duplicate in enumerate(
                automaton.earlier_windows(passage, length)
            ):
                assert is_duplicate == (tuple(words[start : start + length]) in seen)
                seen.add(tuple(words[start : start + length]))


def test_unindexed_passage_matches_only_earlier_indexed_passages():
    rng = Random(5)
    for length in (1, 2, 3, 5) * 25:
        texts = [
            rng.choices([b"a", b"b", b"c"], [5, 3, 1], k=rng.randint(length, 20))
            for _ in range(7)
        ]
        passages = [
            Passage(n, 0, 0, len(t) - length + 1, 0, False, b" ".join(t))
            for n, t in enumerate(texts)
        ]
        windows = [
            [
                tuple(text[start : start + length])
                for start in range(len(text) - length + 1)
            ]
            for text in texts
        ]
        automaton = SuffixAutomaton.of(passages[1::2])
        for i in range(0, len(texts), 2):
            earlier_windows = {
                window
                for indexed_windows in windows[1:i:2]
                for window in indexed_windows
            }
            expected = [window in earlier_windows for window in windows[i]]
            assert list(automaton.earlier_windows(passages[i], length)) == expected


def test_substring_report_matches_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir),
        sample_dir,
        queries_sql.SUBSTRING_DEDUP,
    )


def test_suffix_array_report_matches_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        queries.suffix_array_dedup(spark, sample_dir),
        sample_dir,
        queries_sql.SUFFIX_ARRAY_DEDUP,
    )
