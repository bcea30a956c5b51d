"""Keyword search over the ``sku_name`` of order lines.

Many lines share a name, so values that depend only on the name are computed once per distinct name.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.parsing import optimization_barrier
from shoptide.functions.text import (
    bm25,
    contains_all_terms,
    might_contain_term,
    occurrences,
    terms,
)
from shoptide.operators.joins import join_dimension

NAMES_PER_SHARD = 10_000


def with_terms(df: DataFrame) -> DataFrame:
    """Tokenize ``sku_name`` into a ``terms`` column."""
    return df.withColumn("terms", optimization_barrier(terms(F.col("sku_name"))))


def aggregate_by_name(
    lines: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute the line count, ``extra_aggs`` and ``terms`` per name and group, dropping names with no terms."""
    names = lines.groupBy(*group_cols, "sku_name").agg(
        F.count("*").alias("lines"), *extra_aggs
    )
    return with_terms(names).filter(F.size("terms") > 0)


def explode_terms(df: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per distinct ``term``, with its index (``place``) and frequency (``count``).

    Frequencies come from run-length encoding the sorted terms, which stays cheap even for very long names.
    """
    sorted_df = df.withColumn("terms", optimization_barrier(F.sort_array("terms")))
    indexes = F.sequence(F.lit(0), F.size("terms") - 1)
    run_ends = F.filter(
        indexes,
        lambda index: ~F.get("terms", index).eqNullSafe(F.get("terms", index + 1)),
    )
    runs = sorted_df.withColumn("ends", optimization_barrier(run_ends)).select(
        "*", F.posexplode("ends").alias("place", "end")
    )
    run_length = F.col("end") - F.coalesce(F.get("ends", F.col("place") - 1), F.lit(-1))
    return runs.withColumns({"term": F.get("terms", "end"), "count": run_length}).drop(
        "ends", "end"
    )


def filter_all_terms(lines: DataFrame, query_terms: Sequence[str]) -> DataFrame:
    """Keep lines whose name contains all ``query_terms``, adding ``terms``."""
    prefilter = reduce(
        operator.and_,
        [might_contain_term(F.col("sku_name"), term) for term in query_terms],
        F.lit(True),
    )
    has_all_terms = contains_all_terms(
        F.col("terms"), F.lit(list(query_terms)).cast("array<string>")
    )
    return with_terms(lines.filter(prefilter)).filter(has_all_terms)


def filter_any_term(lines: DataFrame, query_terms: Sequence[str]) -> DataFrame:
    """Keep lines whose name contains any of ``query_terms``, adding ``terms`` and a ``matched_terms`` count."""
    prefilter = reduce(
        operator.or_,
        [might_contain_term(F.col("sku_name"), term) for term in query_terms],
        F.lit(False),
    )
    match_count = F.size(
        F.array_intersect("terms", F.lit(list(query_terms)).cast("array<string>"))
    )
    return (
        with_terms(lines.filter(prefilter))
        .withColumn("matched_terms", match_count)
        .filter(F.col("matched_terms") > 0)
    )


def corpus_stats_aggs() -> list[Column]:
    """Return aggregates over ``aggregate_by_name`` output: the count of ``documents`` (lines) and ``mean_length``."""
    mean_length = F.sum(F.col("lines") * F.size("terms")) / F.sum("lines")
    return [F.sum("lines").alias("documents"), mean_length.alias("mean_length")]


def with_bm25_score(
    hits: DataFrame, names: DataFrame, term_freqs: Sequence[Column]
) -> DataFrame:
    """Add each hit's BM25 ``score`` against the ``names`` corpus, and the ``total`` number of lines with all terms.

    ``term_freqs`` holds one expression per query term, giving its frequency in a row's ``terms``.
    """
    doc_freqs = F.array(
        *[F.sum(F.when(term_freq > 0, F.col("lines"))) for term_freq in term_freqs]
    )
    has_all_terms = reduce(
        operator.and_, [term_freq > 0 for term_freq in term_freqs], F.lit(True)
    )
    stats = F.struct(
        *corpus_stats_aggs(),
        doc_freqs.alias("holders"),
        F.sum(F.when(has_all_terms, F.col("lines"))).alias("all"),
    )
    corpus = F.col("corpus")
    term_scores = [
        bm25(
            term_freq,
            F.size("terms"),
            corpus["holders"][index],
            corpus["documents"],
            corpus["mean_length"],
        )
        for index, term_freq in enumerate(term_freqs)
    ]
    score = sum([F.zeroifnull(term_score) for term_score in term_scores], F.lit(0.0))
    hits_with_stats = hits.withColumn(
        "corpus", optimization_barrier(names.agg(stats).scalar())
    )
    return hits_with_stats.withColumns({"score": score, "total": corpus["all"]}).drop(
        "corpus"
    )


def term_counts(query_terms: Sequence[str]) -> list[Column]:
    """Return the frequency of each query term in a row's ``terms``."""
    return [occurrences(F.col("terms"), F.lit(term)) for term in query_terms]


def match_keywords(
    keywords: DataFrame,
    names: DataFrame,
    group_cols: Sequence[str] = (),
    names_per_shard: int = NAMES_PER_SHARD,
) -> DataFrame:
    """Join each distinct ``keyword`` (an array of terms) to the ``aggregate_by_name`` rows containing all its terms.

    Each keyword is joined only on its rarest term, and the postings of common terms are sharded to limit skew.
    ``holders`` lists the keyword's terms with their document frequencies (line counts). ``names`` is read three times.
    """
    term_key = ["term", *group_cols]
    query_terms = (
        keywords.select(*group_cols, "keyword")
        .distinct()
        .withColumn("term", F.explode("keyword"))
    )
    postings = names.withColumn("term", F.explode(F.array_distinct("terms")))
    postings = join_dimension(
        postings, query_terms.select(*term_key).distinct(), term_key, "left_semi"
    )
    vocabulary = postings.groupBy(*term_key).agg(
        F.count("*").alias("names"), F.sum("lines").alias("lines")
    )
    vocabulary = vocabulary.withColumn(
        "shards", F.ceil(F.col("names") / names_per_shard)
    )

    keyword_stats = (
        join_dimension(query_terms, vocabulary, term_key, "inner")
        .groupBy(*group_cols, "keyword")
        .agg(
            F.min(F.struct("names", "term", "shards")).alias("rarest"),
            F.sort_array(F.collect_list(F.struct("term", "lines"))).alias("holders"),
        )
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.col("rarest.shards") - 1)).alias(
        "shard"
    )
    in_vocab_keywords = keyword_stats.filter(F.size("holders") == F.size("keyword"))
    probes = in_vocab_keywords.select(
        *group_cols, "keyword", "holders", "rarest.term", all_shards
    )

    common_terms = vocabulary.filter(F.col("shards") > 1).select(*term_key, "shards")
    shard_id = F.zeroifnull(F.pmod(F.xxhash64("sku_name"), "shards"))
    sharded = join_dimension(postings, common_terms, term_key).withColumn(
        "shard", shard_id
    )
    matches = sharded.join(probes, [*term_key, "shard"]).filter(
        contains_all_terms(F.col("terms"), F.col("keyword"))
    )
    return matches.select(*names.columns, "keyword", "holders")


def score_keywords(
    keywords: DataFrame, names: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Run ``match_keywords`` and add a BM25 ``score``, treating each ``group_cols`` group as a separate corpus."""
    doc_terms = F.col("terms")

    def add_term_score(acc: Column, term_stats: Column) -> Column:
        term_freq = occurrences(doc_terms, term_stats["term"])
        return acc + bm25(
            term_freq,
            F.size(doc_terms),
            term_stats["lines"],
            F.col("documents"),
            F.col("mean_length"),
        )

    matches = join_dimension(
        match_keywords(keywords, names, group_cols),
        names.groupBy(*group_cols).agg(*corpus_stats_aggs()),
        group_cols,
    )
    return matches.withColumn(
        "score", F.aggregate("holders", F.lit(0.0), add_term_score)
    )
