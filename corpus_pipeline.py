"""Build a training mix from raw documents in five stages, materializing each stage's output as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.decontamination import drop_contaminated
from shoptide.llm.frames import stored
from shoptide.llm.jaccard_join import drop_near_duplicates
from shoptide.llm.mixing import apply_mix_plan, plan_mix
from shoptide.llm.queries import SOURCE_WEIGHTS
from shoptide.llm.secret_scan import redacted
from shoptide.llm.tables import conform_to_schema, read_table
from shoptide.llm.toxicity import fit_toxicity_model, held_out


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model and keep documents scoring below 0.5. If there are no labels, all documents are kept."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return fit_toxicity_model(docs, train_labels).drop_toxic(
        conform_to_schema(docs, "documents")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Documents with no words are always kept."""
    return drop_near_duplicates(conform_to_schema(docs, "documents"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        conform_to_schema(docs, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every document, recomputing ``n_chars`` where the text changes."""
    masked_df = conform_to_schema(docs, "documents").withColumn(
        "masked", redacted(F.col("text"))
    )
    n_chars = F.when(F.col("masked") != F.col("text"), F.length("masked")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumns({"text": F.col("masked"), "n_chars": n_chars}).drop(
        "masked"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight. Each row is one ``piece`` (a full document or an excerpt) of ``taken`` words."""
    mixed_df = apply_mix_plan(
        plan_mix(conform_to_schema(docs, "documents"), SOURCE_WEIGHTS)
    )
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, saving each stage's output to the shared directory.

    Every stage accepts nulls in any column, texts of any length, duplicate rows and empty input, and handles them
    as documented by its operator. Columns outside the ``documents`` schema are dropped.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
