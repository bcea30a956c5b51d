"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shoptide.llm import jaccard_join, queries, queries_sql
from shoptide.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    prune_candidates,
    similarity_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def generate_near_duplicates() -> dict[int, str | None]:
    rng = Random(3)

    def mutate_words(text: str, rate: float) -> str:
        return " ".join(
            generate_text(rng, 1) if rng.random() < rate else word
            for word in text.split()
        )

    original = generate_text(rng, 150)
    words = generate_text(rng, 400).split()
    long_text = generate_text(rng, 200_000)
    texts = (
        [mutate_words(original, 0.015) for _ in range(70)]
        + [original] * 30
        + [original.replace(" ", "\n")]
    )
    # Each sliding window is similar only to its neighbours. The two texts after them have a similarity of exactly 0.8.
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(words[:8]),
        " ".join(words[:9]),
        long_text,
        mutate_words(long_text, 0.01),
        long_text[:600_000],
    ]
    texts += [
        f"{original[:500]} {generate_text(rng, 40)}" for _ in range(20)
    ] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def brute_force_clusters(texts: dict) -> list[tuple[int, int, int]]:
    doc_words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in doc_words.items()
        if words
    }
    neighbours = {doc_id: set() for doc_id in texts}
    for doc_id, left in shingles.items():
        for other_id, right in shingles.items():
            if doc_id != other_id and 9 * len(left & right) >= 4 * (
                len(left) + len(right)
            ):
                neighbours[doc_id].add(other_id)
    labels = {doc_id: doc_id for doc_id in texts}
    for _ in texts:
        labels = {
            doc_id: min(labels[other_id] for other_id in (doc_id, *neighbours[doc_id]))
            for doc_id in texts
        }
    return [(doc_id, labels[doc_id], len(neighbours[doc_id])) for doc_id in texts]


@pytest.mark.parametrize("block_texts", [256, 8])
def test_counts_each_link_once_regardless_of_block_size(spark, block_texts):
    texts = generate_near_duplicates()
    clusters = similarity_classes(documents(spark, texts), block_texts=block_texts)
    assert_rows(
        clusters.select("doc_id", "class_id", "n_links"), brute_force_clusters(texts)
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    a, b, c = (generate_text(Random(seed), 100) for seed in range(3))
    rows = [
        (1, a),
        (1, a),
        (2, f"{a} more"),
        (None, a),
        (None, b),
        (None, b),
        (1, c),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    assert_rows(
        drop_near_duplicates(docs),
        [(1, a), (None, b), (1, c), (5, None), (6, None), (7, "")],
    )
    expected_links = [(1, 3)] * 4 + [(None, 1)] * 2 + [(1, 0), (5, 0), (6, 0), (7, 0)]
    assert_rows(similarity_classes(docs).select("class_id", "n_links"), expected_links)


@pytest.mark.parametrize("doc_id", [1, None])
def test_duplicate_rows_are_all_counted_but_deduplicated_before_tiling(
    spark, monkeypatch, doc_id
):
    def spy_on_tiles(*args):
        tiles = make_tiles(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    make_tiles = jaccard_join._tiles
    tile_row_counts = []
    text = generate_text(Random(5), 100)
    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    docs = spark.createDataFrame(
        [(doc_id, text)] * 500 + [(2, f"{text} more")], "doc_id LONG, text STRING"
    )
    assert_rows(
        similarity_classes(docs).select("class_id", "n_links"),
        [(doc_id or 2, 500)] * 501,
    )
    assert tile_row_counts == [2]


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    for matches, comparisons in [(20, 32), (30, 32), (50, 64)]:
        density = grid**matches * (1 - grid) ** (comparisons - matches)
        tail = density[grid >= 0.8].sum() / density.sum()
        assert SimilarityConfig().posterior(matches, comparisons) == pytest.approx(
            tail, rel=1e-3
        )


def test_prunes_dissimilar_pairs_and_keeps_close_pairs_for_verification():
    words = generate_text(Random(4), 600).split()
    config = SimilarityConfig()
    texts = pa.array(
        [" ".join(words[start : start + 300]) for start in (0, 5, 36, 130, 300)]
    )
    signatures = config.signatures(config.shingles(texts))
    assert prune_candidates(signatures, np.zeros(4, int), np.arange(1, 5), config)[
        1
    ].tolist() == [1, 2]


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"words": 0}, {"threshold": 0.01}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)


def test_report_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.jaccard_join(spark, sample_dir), sample_dir, queries_sql.JACCARD_JOIN
    )
