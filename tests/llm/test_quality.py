"""Tests for text quality metrics and adaptive thresholds."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from shoptide.llm import queries
from shoptide.llm.frames import stored
from shoptide.llm.quality import (
    sketch,
    thresholds,
    with_text_counts,
    apply_quality_rules,
)
from shoptide.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
)


def counted_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_counts_match_reference_implementation(spark):
    rng = Random(11)
    fragments = ["a", "b", "é😀", "#", "<|>", " ", " ", "\n", "\r\n", "\x0b", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)),
    ]
    texts += [
        generate_text(rng, 49),
        generate_text(rng, 50),
        f"{generate_text(rng, 25)}{' x' * 25}",
        generate_text(rng, 200_000) + "\nend\nend",
    ]
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    rows = collect_by_doc_id(
        with_text_counts(documents(spark, texts)).select("doc_id", *metric_columns)
    )
    assert [rows[doc_id][1:] for doc_id in sorted(rows)] == list(
        map(counted_by_hand, texts)
    )


@pytest.fixture(scope="module")
def counted(spark):
    """Compute text counts for prose (symbols are rare), code (symbols are common) and one code sample in four groups."""
    rng = Random(12)

    def generate_code() -> str:
        return " ".join(
            f"{word}{'#' * rng.randint(0, 1)}"
            for word in generate_text(rng, 80).split()
        )

    rows = [
        (generate_text(rng, 80), lang, "web")
        for lang in ("en", None)
        for _ in range(200)
    ]
    rows += [(generate_code(), "c", "repo") for _ in range(60)] + [
        (None, "none", "none")
    ]
    probe_text = generate_code()
    probes = [
        (-1, "c", "repo"),
        (-2, None, "web"),
        (-3, "c", "rare"),
        (-4, "rare", None),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)] + [
        (doc_id, probe_text, *group) for doc_id, *group in probes
    ]
    docs = spark.createDataFrame(
        rows, "doc_id LONG, text STRING, lang STRING, source STRING"
    )
    return stored(with_text_counts(docs), "counts")


def test_thresholds_fall_back_from_group_to_language_to_corpus(counted):
    rows = collect_by_doc_id(apply_quality_rules(counted))
    assert [rows[doc_id].broken_rules for doc_id in (-1, -2, -3, -4)] == [
        [],
        ["symbols"],
        [],
        ["symbols"],
    ]
    assert {doc_id for doc_id, row in rows.items() if not row.kept} == {-2, -4, 460}


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(counted):
    partial_sketches = sketch(counted.filter("doc_id < 77")).union(
        sketch(counted.filter("doc_id >= 77"))
    )
    full_limits, merged_limits = (
        {row[:2]: row.limits for row in thresholds(s, 0).collect()}
        for s in (sketch(counted), partial_sketches)
    )
    assert full_limits == merged_limits
    lengths = [
        row.word_chars / row.n_words for row in counted.filter("lang = 'en'").collect()
    ]
    exact_quartiles = np.quantile(lengths, [0.25, 0.75])
    assert list(full_limits["en", "web"]["word_length"]) == pytest.approx(
        exact_quartiles, rel=0.0101
    )


def test_predictions_match_quality_labels(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    predictions = (
        queries.quality_verdicts(spark, large_dir).join(labels, "doc_id").collect()
    )
    assert not any(row.kept for row in predictions if row.base_failed)
    for label in (0, 1):
        correct = [
            row.kept == label
            for row in predictions
            if row.quality == label and not row.base_failed
        ]
        assert sum(correct) >= 0.98 * len(correct) > 0
