"""Tests for operator edge cases: empty tables, all-null rows, duplicate rows and column name collisions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.decontamination import with_leaks
from shoptide.llm.jaccard_join import similarity_classes
from shoptide.llm.mixing import plan_mix, cyclic_weights
from shoptide.llm.quality import with_text_counts, apply_quality_rules
from shoptide.llm.secret_scan import with_secrets
from shoptide.llm.substring_dedup import remove_repeated_substrings
from shoptide.llm.suffix_array_dedup import remove_repeated_passages
from shoptide.llm.tables import SCHEMAS
from shoptide.llm.toxicity import fit_toxicity_model


def scored(docs: DataFrame) -> DataFrame:
    return fit_toxicity_model(
        docs, docs.select("doc_id", F.lit(0).alias("toxic"))
    ).score(docs)


# Operators, each keyed by one of its output columns.
OPERATORS = {
    "score": scored,
    "n_removed": remove_repeated_substrings,
    "removed_spans": remove_repeated_passages,
    "taken": lambda docs: plan_mix(docs, cyclic_weights(1)),
    "class_id": similarity_classes,
    "leaks": lambda docs: with_leaks(
        docs, docs.select(F.col("doc_id").alias("item_id"), "text")
    ),
    "secrets": with_secrets,
    "kept": lambda docs: apply_quality_rules(with_text_counts(docs)),
}
PASSTHROUGH_COLUMNS = "KEY attached result found row plan digest doc first home node origin limits toxic count a.b`c".split()


@pytest.mark.parametrize("column", OPERATORS)
def test_empty_input_returns_no_rows(spark, with_siblings, column):
    def check(column: str) -> None:
        result = OPERATORS[column](
            spark.newSession().createDataFrame([], SCHEMAS["documents"])
        )
        assert column in result.columns and result.collect() == []

    with_siblings(check)


@pytest.mark.parametrize("column", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, with_siblings, column):
    def check(column: str) -> None:
        rows = [
            (None,) * 5,
            (1, "", "", "", 0),
            (2, "word " * 120, "en", "web", 600),
        ] * 2
        docs = spark.newSession().createDataFrame(rows, SCHEMAS["documents"])
        docs = docs.withColumns(
            {name: F.lit("mine") for name in [*PASSTHROUGH_COLUMNS, column]}
        )
        result = OPERATORS[column](docs)
        assert (
            result.columns[: len(docs.columns)] == docs.columns
            and result.columns.count(column) == 1
        )
        actual = result.collect()
        assert (
            sorted(row.doc_id or 0 for row in actual) == [0, 0, 1, 1, 2, 2]
            and len(set(map(repr, actual))) == 3
        )
        assert all(
            row[name] == "mine" != row[column]
            for row in actual
            for name in PASSTHROUGH_COLUMNS
        )

    with_siblings(check)
