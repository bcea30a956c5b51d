"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Blocks are allocated to sources in proportion to their targets, then to each source's shards in proportion to their
sizes. Each shard concatenates its documents in a seeded order and fills its quota with as many full passes as fit,
followed by a seeded sample of blocks. This spreads a large source across many independent tasks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import count, cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.frames import (
    unique_column_name,
    stored,
    chunked_text_udf,
    transform_hot_keys,
    expand_struct,
    working_tables,
)

BLOCK_WORDS = 1024
# Mix weights are set manually, so sources are planned on the driver. Inputs with more sources than this are rejected.
MAX_SOURCES = 100_000
MAX_SHARDS = 16_384
SHARD_DOCUMENTS = 64

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# For a small corpus, the allocation block size shrinks so that the average source still gets this many blocks.
_BLOCKS_PER_SOURCE = 1024
_QUOTAS = "origin STRING, shard LONG, words LONG, quota LONG, stride LONG, turn LONG, source_size LONG, target DOUBLE"


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, ordered by code point with the null source last."""
    return lambda sources: [weight for weight, _ in zip(cycle(weights), sources)]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Add a sampling plan to ``docs`` for a mix of ``share`` times their total word count, weighted by ``source``.

    Each source's ``target`` is capped at ``max_passes`` times its ``source_size``, and the excess is redistributed by
    weight. A document of ``size`` words is included in full ``passes`` times, plus its ``extra_spans`` (word offsets,
    end exclusive), for a total of ``taken`` words. Each source ends up within a few blocks of its target, and the plan
    is deterministic.

    Null is treated as its own source, and sources missing from a weight mapping get weight 0. Null and empty texts
    have size 0, and long texts span multiple blocks. Duplicate rows are counted separately, and heavily duplicated
    rows are salted across shards. Quotient ties go to the earlier source. Other columns are preserved unless a result
    column has the same name. Empty input produces empty output.
    """
    # Alias the input columns to avoid name collisions, and keep them separate so that unused ones can be pruned.
    passthrough = {
        f"given_{i}": F.col(f"`{name.replace('`', '``')}`")
        for i, name in enumerate(docs.columns)
    }
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    source_key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("null"))
    columns = passthrough | {
        "doc_id": F.col("doc_id"),
        "origin": source_key,
        "lot": shuffle_key,
        "size": _word_count(),
    }
    df = transform_hot_keys(
        docs.select(*[column.alias(name) for name, column in columns.items()]),
        _salt_duplicate_rows,
    )
    num_shards = F.least(
        F.ceil(F.count("*") / SHARD_DOCUMENTS), F.lit(MAX_SHARDS)
    ).alias("shards")
    sources = stored(df.groupBy("origin").agg(num_shards), "sources")
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    df = df.join(F.broadcast(sources), "origin").withColumn(
        "shard", F.pmod("lot", "shards")
    )

    with working_tables(docs.sparkSession) as stage:
        shard_sizes = stage(
            df.groupBy("origin", "shard").agg(F.sum("size").alias("words")), "shards"
        )
        quotas = stored(
            _compute_shard_quotas(
                shard_sizes, weights, share, max_passes, block_words, seed
            ),
            "quotas",
        )

    running_window = (
        Window.partitionBy("origin", "shard")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    plan_df = df.join(quotas, ["origin", "shard"]).withColumn(
        "start", F.sum("size").over(running_window) - F.col("size")
    )
    plan_df = plan_df.withColumn("passes", F.expr("if(size = 0, 0, quota DIV words)"))
    plan_df = plan_df.withColumn("extra_spans", _partial_pass_spans(block_words))
    extra_words = F.aggregate(
        "extra_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    sampled_words = (F.col("passes") * F.col("size") + extra_words).alias("taken")
    plan = F.struct(
        "size", "source_size", "target", sampled_words, "passes", "extra_spans"
    )
    plan_col = unique_column_name(docs, "plan")
    return expand_struct(
        plan_df.select(*passthrough, plan).toDF(*docs.columns, plan_col),
        F.col(plan_col),
    ).drop(plan_col)


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Expand the output of ``plan_mix`` into one row per full pass over a document and one per extra span.

    ``piece`` numbers each document's rows from 0, and ``text`` and ``taken`` hold that piece's text and word count.
    """

    def extract_spans(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
        excerpts = []
        for text, doc_spans in zip(arrays.to_utf8_bytes(texts), spans.to_pylist()):
            starts = (
                np.append(arrays.word_start_offsets(text), len(text))
                if doc_spans
                else None
            )
            excerpts.append(
                [
                    text[starts[span["start"]] : starts[span["end"]]].rstrip()
                    for span in doc_spans
                ]
            )
        return excerpts

    excerpts_col = unique_column_name(plan_df, "excerpts")
    piece_col = unique_column_name(plan_df, "number")
    span_texts = chunked_text_udf(extract_spans, "ARRAY<STRING>")(
        F.when(F.size("extra_spans") > 0, F.col("text")), "extra_spans"
    )
    piece_indices = F.sequence(F.lit(0), F.col("passes") + F.size("extra_spans") - 1)
    pieces = (
        plan_df.where(F.col("taken") > 0)
        .withColumn(excerpts_col, span_texts)
        .withColumn(piece_col, F.explode(piece_indices))
    )
    span_idx = (F.col(piece_col) - F.col("passes")).cast("int")
    span = F.get("extra_spans", span_idx)
    text = F.coalesce(F.get(excerpts_col, span_idx), "text")
    sampled_words = F.coalesce(span["end"] - span["start"], "size")
    pieces = pieces.withColumns(
        {"text": text, "taken": sampled_words, "piece": F.col(piece_col)}
    )
    return pieces.drop(excerpts_col, piece_col, "passes", "extra_spans")


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap among the remaining entries."""
    is_capped = np.zeros(len(weights), bool)
    while uncapped_weight := weights[~is_capped].sum():
        targets = np.where(
            is_capped, caps, weights * (total - caps[is_capped].sum()) / uncapped_weight
        )
        if (targets <= caps).all():
            return targets
        is_capped |= targets > caps
    return np.where(is_capped, caps, 0.0)


def sainte_lague(votes: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Allocate ``seats`` to the highest quotients ``votes / (2 * seats allocated + 1)``, up to ``caps``.

    Ties go to the earlier entry. There can be billions of seats, so the lowest winning quotient is found by bisection
    rather than by allocating one seat at a time.
    """
    caps = np.where(votes > 0, caps, 0).astype(np.int64)
    if seats >= caps.sum():
        return caps

    def count_seats(min_quotient: float) -> np.ndarray:
        base_seats = votes / min_quotient // 2
        return np.minimum(
            base_seats + (votes / (2 * base_seats + 1) >= min_quotient), caps
        ).astype(np.int64)

    low, high = 0.0, 2.0 * votes.max()
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if count_seats(mid).sum() > seats else (low, mid)
    allocated = count_seats(high)
    allocated[
        np.flatnonzero(count_seats(low) > allocated)[: seats - allocated.sum()]
    ] += 1
    return allocated


def _word_count() -> Column:
    def count_words(texts: pa.Array) -> np.ndarray:
        encoded = arrays.to_utf8_bytes(texts)
        ends = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return np.diff(
            np.searchsorted(arrays.word_start_offsets(b" ".join(encoded)), ends)
        )

    return chunked_text_udf(count_words, "LONG")("text")


def _salt_duplicate_rows(crowd: DataFrame) -> DataFrame:
    """Salt the shuffle key (``lot``) of each hot-key row in ``crowd`` with its row number among its duplicates.

    Duplicates are numbered in buckets to avoid sending them all to one task. They are identical in every column the
    mix depends on, so the order in which they are numbered doesn't matter.
    """
    duplicates = stored(
        crowd.withColumn("serial", F.monotonically_increasing_id()), "copies"
    )
    duplicates = duplicates.withColumn(
        "pile", F.pmod(F.xxhash64("serial"), F.lit(MAX_SHARDS))
    )
    bucket_keys = ["origin", "lot", "pile"]
    offset = F.sum("count").over(
        Window.partitionBy("origin", "lot").orderBy("pile")
    ) - F.col("count")
    bucket_offsets = (
        duplicates.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("earlier"))
    )
    row_number = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("serial")
    )
    return (
        duplicates.join(bucket_offsets, bucket_keys)
        .withColumn("lot", F.xxhash64("lot", row_number))
        .select(*crowd.columns)
    )


def _compute_shard_quotas(
    shards: DataFrame,
    weights: Weights,
    share: float,
    max_passes: int,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Compute each shard's word ``quota``, and the ``stride`` and offset (``turn``) that permute its blocks."""
    totals = sorted(shards.groupBy("origin").agg(F.sum("words")).collect())
    source_keys = [key for key, _ in totals]
    sizes = np.array([size for _, size in totals], np.int64)
    sources = [key[1:] if key[0] == "+" else None for key in source_keys]
    source_weights = np.array(
        (
            weights(sources)
            if callable(weights)
            else [weights.get(name, 0) for name in sources]
        ),
        float,
    )
    if (
        not (source_weights >= 0).all()
        or share < 0
        or max_passes < 1
        or block_words < 1
    ):
        raise ValueError(
            "weights and the share must not be negative; passes and blocks must be at least 1"
        )
    targets = allocate_capped_targets(
        source_weights, max_passes * sizes, share * sizes.sum()
    )
    block_size = int(
        np.clip(
            targets.sum() // (_BLOCKS_PER_SOURCE * max(len(sizes), 1)), 1, block_words
        )
    )
    seats = sainte_lague(
        targets, round(targets.sum() / block_size), -(-max_passes * sizes // block_size)
    )

    def allocate_to_shards(source_shards: pd.DataFrame) -> pd.DataFrame:
        source_shards = source_shards.sort_values("shard")
        word_counts = source_shards["words"].to_numpy()
        first_row = source_shards.iloc[0]
        capacity = max_passes * word_counts
        quota = block_size * sainte_lague(
            word_counts, first_row["seats"], capacity // block_size
        )
        # A source near its cap also needs the trailing partial blocks of its shards.
        shortfall = (
            capacity.sum()
            if first_row["target"] >= capacity.sum()
            else block_size * first_row["seats"]
        ) - quota.sum()
        quota += np.diff(np.minimum(np.cumsum(capacity - quota), shortfall), prepend=0)
        num_blocks = np.maximum(word_counts // block_words, 1)
        stride, offset = np.random.default_rng(first_row["salt"] & 0xFFFFFFFF).integers(
            0, num_blocks, (2, len(num_blocks))
        )
        stride = [
            next(s for s in count(start) if math.gcd(s, n) == 1)
            for start, n in zip(stride, num_blocks)
        ]
        return source_shards.assign(quota=quota, stride=stride, turn=offset).drop(
            columns=["seats", "salt"]
        )

    columns = {
        "origin": pa.array(source_keys, pa.string()),
        "source_size": sizes,
        "target": targets,
        "seats": seats,
    }
    source_plan = shards.sparkSession.createDataFrame(pa.table(columns))
    source_plan = source_plan.withColumn("salt", F.xxhash64(F.lit(seed), "origin"))
    return (
        shards.join(F.broadcast(source_plan), "origin")
        .groupBy("origin")
        .applyInPandas(allocate_to_shards, _QUOTAS)
    )


def _partial_pass_spans(block_size: int) -> Column:
    """Return a document's word spans that fall in the blocks sampled for its shard's final, partial pass.

    Full blocks are ranked in a seeded order using a stride coprime to the block count, and a trailing partial block
    ranks last. Blocks are selected in rank order until the quota is met.
    """
    start, size = F.col("start"), F.col("size")
    num_full_blocks = F.expr(f"words DIV {block_size}")

    def get_sampled_span(block_idx: Column) -> Column:
        permuted_idx = (block_idx * F.col("stride") + F.col("turn")) % num_full_blocks
        rank = F.when(block_idx < num_full_blocks, permuted_idx).otherwise(block_idx)
        sampled_words = F.least(
            F.col("quota") % F.col("words") - rank * block_size, F.lit(block_size)
        )
        offset = block_idx * block_size - start
        return F.struct(
            F.greatest(offset, F.lit(0)).alias("start"),
            F.least(offset + sampled_words, size).alias("end"),
        )

    block_indices = F.sequence(
        F.expr(f"start DIV {block_size}"),
        F.expr(f"(start + size - 1) DIV {block_size}"),
    )
    spans = F.transform(
        F.when(size > 0, block_indices).otherwise(F.array()), get_sampled_span
    )
    return F.filter(spans, lambda span: span["start"] < span["end"])
