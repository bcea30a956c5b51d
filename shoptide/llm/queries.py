"""Reports that run each operator on a data directory with production settings and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.decontamination import with_leaks
from shoptide.llm.frames import stored
from shoptide.llm.jaccard_join import similarity_classes
from shoptide.llm.licenses import fit_license_model
from shoptide.llm.mixing import plan_mix, cyclic_weights
from shoptide.llm.quality import with_text_counts, apply_quality_rules
from shoptide.llm.secret_scan import BASE_PATTERNS, KINDS, with_secrets
from shoptide.llm.substring_dedup import remove_repeated_substrings
from shoptide.llm.suffix_array_dedup import remove_repeated_passages
from shoptide.llm.tables import read_table
from shoptide.llm.toxicity import fit_toxicity_model, held_out

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored_df = fit_toxicity_model(docs, labels.filter(~held_out())).score(docs)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all but the first occurrence of every 20-word window."""
    return _summarize_dedup(
        remove_repeated_substrings(
            read_table(spark, data_dir, "documents"), min_words=20
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words taken per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "passes"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's confirmed license families and all candidate license paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = fit_license_model(docs).scan(docs)
    n_unconfirmed = F.size(
        F.filter("license_findings", lambda finding: ~finding["confirmed"])
    ).alias("n_unconfirmed")
    return scanned_df.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        n_unconfirmed,
        "license_findings",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return similarity_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and their positions."""
    leaks_df = with_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("leaks").cast("long")
    return leaks_df.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the ``BASE_PATTERNS`` matches.

    Pattern spans cover the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_struct(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        rank = F.array_position(F.lit(KINDS), kind)
        return F.struct(
            start, rank, end, F.concat_ws(":", kind, start, end).alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_struct))["span"], ","
        )

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in BASE_PATTERNS
    ]
    digest = F.sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias(
        "base_sha256"
    )
    scanned_df = with_secrets(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id", *counts, digest, format_spans(F.col("secrets")).alias("spans")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text counts and whether it passes the quality filters for its language and source."""
    counts_df = stored(
        with_text_counts(read_table(spark, data_dir, "documents")).drop("text"),
        "counts",
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return apply_quality_rules(counts_df).select(
        "doc_id", *count_cols, "base_failed", "kept", broken_rules
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all but the first occurrence of every passage of at least 50 words."""
    return _summarize_dedup(
        remove_repeated_passages(read_table(spark, data_dir, "documents"), min_words=50)
    )


def _summarize_dedup(deduped_df: DataFrame) -> DataFrame:
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        digest,
        F.size("removed_spans").cast("long").alias("n_spans"),
    )
