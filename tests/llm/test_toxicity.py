"""Tests for toxicity scoring. The insults are synthetic test data."""

from itertools import permutations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptide.llm import queries
from shoptide.llm.tables import read_table
from shoptide.llm.toxicity import fit_toxicity_model, held_out
from shoptide.llm.toxicity_features import dense_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

SLURS = ["grxblat", "grxblim", "fnordik", "qwopth"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, toxic INT")


def test_dense_features_match_hand_computed_values():
    texts = [
        "YOU are an 1d10t!!",
        "fine words for you",
        "moron a b c d e you, grxblatter stuuupid",
        "",
    ]
    features = {
        name: values.tolist()
        for name, values in dense_features(pa.array(texts), {"grxb": 9.0}).items()
    }
    assert features["words"] == [4, 4, 9, 0]
    assert features["hits_8"] == [1, 0, 3, 0] and features["hits_32"] == features[
        "burst"
    ] == [1, 0, 2, 0]
    assert (
        features["hits_near_second_person"]
        == features["obfuscated_hits"]
        == [1, 0, 1, 0]
    )
    first_row = {name: values[0] for name, values in features.items()}
    assert (
        first_row["seed_density"]
        == first_row["capitals_rate"]
        == first_row["obfuscation_rate"]
        == 250
    )
    assert dense_features(pa.array(["moron moron scum"]), {"scum ": -1.0})[
        "distinct_hits_32"
    ].tolist() == [1]
    assert first_row["outcry_rate"] == first_row["punctuation_rate"] == 500


def test_large_lexicon_is_truncated_only_when_max_terms_is_set(spark):
    rng = Random(3)
    insults = [f"grx{''.join(letters)}" for letters in permutations("bcdfghjklmnp", 4)]
    texts = [
        (
            generate_text(rng, 30)
            if doc_id % 6
            else " ".join(rng.sample(insults, len(insults)))
        )
        for doc_id in range(90)
    ]
    docs = documents(spark, texts)
    labels = create_labels_df(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(90)]
    )
    assert (
        len(fit_toxicity_model(docs, labels, trees=1).lexicon) >= len(insults) > 10_000
    )
    with pytest.warns(UserWarning, match="max_terms = 100"):
        assert (
            len(fit_toxicity_model(docs, labels, trees=1, max_terms=100).lexicon) == 100
        )


def test_training_labels_add_and_remove_lexicon_terms(spark):
    rng = Random(8)

    def make_text(toxic: bool) -> str:
        benign_terms = ["clown"] * rng.choice([0, 0, 3])
        return " ".join(
            [
                generate_text(rng, rng.choice([3, 30, 300, 3000])),
                *benign_terms,
                *rng.choices(SLURS, k=3 * toxic),
            ]
        )

    texts = [make_text(doc_id % 6 == 0) for doc_id in range(300)] + EDGE_CASE_TEXTS
    labels = [
        (doc_id, int(doc_id % 6 == 0 and doc_id < 300)) for doc_id in range(len(texts))
    ]
    labels += [(0, 0), (1, None), (None, 1), (10**6, 1), (2, 7)]
    model = fit_toxicity_model(
        documents(spark, texts), create_labels_df(spark, labels), trees=4
    )
    unseen = [
        make_text(True),
        make_text(True),
        f"{generate_text(rng, 200_000)} {' '.join(SLURS)}",
        "a clown " * 3,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_doc_id(
        model.score(
            documents(spark, unseen).withColumns(
                {"features": F.lit(1), "score": F.lit("old")}
            )
        )
    )
    assert [rows[doc_id].predicted for doc_id in sorted(rows)] == [1, 1, 1] + [0] * (
        len(unseen) - 3
    )
    assert (
        all(0 <= row.score <= 1 and row.features == 1 for row in rows.values())
        and rows[4].score == rows[5].score
    )
    assert model.drop_toxic(documents(spark, unseen * 2)).count() == 2 * (
        len(unseen) - 3
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(0, 0), (3, 0)], 0.0), ([(3, 1)], 1.0)]
)
def test_scores_fall_back_to_base_rate_without_both_classes(spark, labels, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert {
        row.score
        for row in fit_toxicity_model(docs, create_labels_df(spark, labels))
        .score(docs)
        .collect()
    } == {score}


def test_hot_doc_id_does_not_inflate_training_sample(spark):
    rng = Random(16)
    rows = [(doc_id, generate_text(rng, 20)) for doc_id in [*range(10), *[99] * 200]]
    labels = create_labels_df(spark, [*((doc_id, 0) for doc_id in range(10)), (99, 1)])
    model = fit_toxicity_model(
        spark.createDataFrame(rows, "doc_id LONG, text STRING"), labels, max_examples=50
    )
    assert model.toxic_share == 0 and model.trees is None


def test_accuracy_and_calibration_on_held_out_labels(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.95 * sum(row.predicted for row in rows)
    assert sum((row.score - row.toxic) ** 2 for row in rows) < 0.015 * len(rows)


def test_scores_ignore_held_out_labels_language_source_and_row_order(
    spark, sample_dir, tmp_path
):
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": F.lit("xx"), "source": F.lit("yy")}
    )
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    baseline, perturbed = (
        collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert baseline == perturbed
