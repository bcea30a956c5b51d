"""Tests for each stage of the corpus pipeline. The toxic text and the credential are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoptide.llm.frames import stored
from shoptide.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import generate_text, split_words

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def write_tables(spark, data_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).coalesce(
            2
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = Random(15)
    item = generate_text(rng, 30)
    texts = {
        doc_id: generate_text(rng, 120) + " you moron, you scum" * (doc_id >= 100)
        for doc_id in range(130)
    }
    texts |= {
        200: texts[0],
        201: f"{texts[1]} more",
        300: f"{generate_text(rng, 50)} {item}",
        400: "the token=Zq9x7Lp4 here",
    }
    texts |= {500: None, 501: "", 502: generate_text(rng, 200_000)}
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id >= 100)) for doc_id in range(125)]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=rows + rows[5:7],
        labels=labels,
        benchmark=[(1, item)],
    )

    docs = read_table(spark, data_dir, "documents")
    remaining_ids = sorted([*texts, 5, 6])
    results = {}
    expected_drops = dict(
        toxicity=range(100, 130),
        near_duplicates=[5, 6, 200, 201],
        decontamination=[300],
        secrets=[],
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(
            stage(
                spark,
                docs.withColumns({"score": F.lit(1), "masked": F.lit(2)}),
                data_dir,
            ),
            name,
        )
        results[name] = docs.collect()
        if name in expected_drops:
            for doc_id in expected_drops[name]:
                remaining_ids.remove(doc_id)
            assert (
                docs.columns == COLUMNS
                and sorted(row.doc_id for row in results[name]) == remaining_ids
            )

    masked = {row.doc_id: (row.text, row.n_chars) for row in results["secrets"]}
    assert masked == {doc_id: (texts[doc_id], None) for doc_id in remaining_ids} | {
        400: ("the token=[REDACTED] here", 25)
    }
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in results[name])
        for name in ("secrets", "mixing")
    )
    assert words_after == pytest.approx(words_before, rel=0.002)


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mix = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert mix.columns[:5] == COLUMNS and mix.collect() == []
