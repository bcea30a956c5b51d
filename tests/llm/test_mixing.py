"""Tests for mixing sources to target weights."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptide.llm import mixing, queries
from shoptide.llm.mixing import (
    allocate_capped_targets,
    apply_mix_plan,
    plan_mix,
    cyclic_weights,
    sainte_lague,
)
from shoptide.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    split_words,
)

SCHEMA = "doc_id LONG, text STRING, source STRING"


def test_sainte_lague_matches_sequential_seat_allocation():
    rng = Random(9)
    for _ in range(300):
        votes, caps = rng.choices([0, 1, 3, 5, 9, 15, 100], k=5), rng.choices(
            [0, 2, 30], k=5
        )
        seats, allocated = rng.randint(0, 40), [0] * 5
        for _ in range(seats):
            if eligible := [
                party
                for party in range(5)
                if votes[party] and allocated[party] < caps[party]
            ]:
                allocated[
                    max(
                        eligible,
                        key=lambda party: Fraction(
                            votes[party], 2 * allocated[party] + 1
                        ),
                    )
                ] += 1
        assert (
            sainte_lague(np.array(votes), seats, np.array(caps)).tolist() == allocated
        )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert allocate_capped_targets(
        np.array([5.0, 2, 1]), np.array([10, 25, 900]), 80
    ).tolist() == [10, 25, 45]
    assert allocate_capped_targets(
        np.array([1.0, 0]), np.array([10, 900]), 80
    ).tolist() == [10, 0]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build skewed sources: one dominant, one too small for its weight, one with no words, one with a single long text."""
    rng = Random(10)
    sources = ["big"] * 900 + ["Tiny"] * 2 + ["é"] * 100 + [None] * 100
    rows = [(generate_text(rng, rng.randint(0, 300)), source) for source in sources]
    rows += [
        (generate_text(rng, 200_000), "long"),
        (None, "void"),
        *((text, "big") for text in EDGE_CASE_TEXTS),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_sources_reach_targets_regardless_of_partitioning(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    rows = collect_by_doc_id(plan_mix(docs, cyclic_weights(5, 2, 1)))
    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, source in corpus:
        assert (
            rows[doc_id].size == len(split_words(text))
            and 0 <= rows[doc_id].taken <= 3 * rows[doc_id].size
        )
        sizes[source] += rows[doc_id].size
        sampled_words[source] += rows[doc_id].taken
    capped_targets = {
        source: 3 * sizes[source] for source in ("Tiny", "void", "é", None)
    }
    remaining_budget = sizes.total() - sum(capped_targets.values())
    targets = capped_targets | {
        "big": remaining_budget * 2 / 3,
        "long": remaining_budget / 3,
    }
    assert {row.source: row.target for row in rows.values()} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows.values()} == sizes
    assert sampled_words == pytest.approx(targets, abs=120)
    assert (
        collect_by_doc_id(plan_mix(docs.repartition(5), cyclic_weights(5, 2, 1)))
        == rows
    )
    assert collect_by_doc_id(plan_mix(docs, cyclic_weights(5, 2, 1), seed=1)) != rows


def test_mixed_texts_match_planned_word_spans(spark, corpus):
    plan_df = plan_mix(
        spark.createDataFrame(corpus, SCHEMA), {"big": 3, "long": 1}, block_words=100
    )
    rows = collect_by_doc_id(plan_df)
    chunks = apply_mix_plan(plan_df).collect()
    assert {chunk.source for chunk in chunks} == {"big", "long"}
    assert sum(chunk.taken for chunk in chunks) == sum(
        row.taken for row in rows.values()
    )
    assert sum(chunk.taken for chunk in chunks) == pytest.approx(
        sum(row.size for row in rows.values()), abs=100
    )
    words = {doc_id: split_words(row.text) for doc_id, row in rows.items()}
    for chunk in chunks:
        row = rows[chunk.doc_id]
        start, end = ([(0, row.size)] * row.passes + row.extra_spans)[chunk.piece]
        assert (
            split_words(chunk.text) == words[chunk.doc_id][start:end]
            and chunk.taken == end - start
        )


def test_counts_duplicate_rows_and_null_ids(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "x"), (1, "a b", "x"), (None, "c d", "x")], SCHEMA
    )
    assert [
        (row.source_size, row.taken) for row in plan_mix(docs, {"x": 1}).collect()
    ] == [(6, 2)] * 3


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, doc_id):
    rows = [(doc_id, "a b c d e", "x")] * 6000 + [
        (100 + i, "f g h i j", "y") for i in range(2000)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        baseline, repartitioned = (
            plan_mix(df, {"x": 1, "y": 1})
            .select("source", "taken", F.spark_partition_id().alias("task"))
            .collect()
            for df in (docs, docs.repartition(3))
        )
    duplicates = [row for row in baseline if row.source == "x"]
    assert (
        len(duplicates) == 6000
        and max(Counter(row.task for row in duplicates).values()) < 2000
    )
    assert sum(row.taken for row in duplicates) == pytest.approx(20_000, abs=20)
    assert Counter(row[:2] for row in baseline) == Counter(
        row[:2] for row in repartitioned
    )


def test_rejects_negative_weights_and_too_many_sources(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], SCHEMA)
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, {"x": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        plan_mix(docs, {"x": 1})


def test_report_on_sample_data(spark, sample_dir):
    totals = (
        queries.source_mix(spark, sample_dir)
        .groupBy("source", "target")
        .sum("taken", "size")
        .collect()
    )
    assert all(
        sampled_words == pytest.approx(target, rel=0.005)
        for _, target, sampled_words, _ in totals
    )
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row[3] for row in totals)
    )
