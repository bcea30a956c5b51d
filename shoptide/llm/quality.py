"""Quality filters with adaptive thresholds per language and source.

Each ratio is summarized by a quantile sketch with logarithmic buckets (DDSketch: Masson, Rim and Lee, 2019). A sketch
has at most about a thousand buckets, estimates any quantile within 1% relative error, and merges in any order by
summing counts. Sketches can therefore be built before the shuffle, rolled up for small groups, persisted and updated
incrementally.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.frames import (
    left_join_as_struct,
    stored,
    chunked_text_udf,
    expand_struct,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Groups with fewer documents fall back to language-level thresholds, then to corpus-level thresholds.
MIN_GROUP_SIZE = 50
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
)

_BUCKET_GROWTH_FACTOR = 1.01 / 0.99
_MIN_BUCKET_VALUE = 1e-4


class QualityRule(NamedTuple):
    """An outlier check on the ratio ``part / whole``. Flags high values, and also low values if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range (IQR). Without it, any nonzero value would be an outlier
    in a group where the ratio is mostly zero.
    """

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.03),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.15),
    "repeated_words": QualityRule("n_repeat_words", "n_words", 0.1),
    "capitals": QualityRule("n_capital_words", "n_words", 0.05),
}


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and a ``base_failed`` flag for texts that are too short or mostly repetition.

    The counts cover the full text: words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier
    line, words within repeated three-word windows, non-blank lines, and uppercase words.

    Null text is treated as empty and fails. Duplicate rows get identical results. Other columns are preserved unless
    an output column has the same name. Empty input produces empty output.
    """
    counts = chunked_text_udf(
        _compute_text_counts, ", ".join(f"{name} LONG" for name in COUNT_COLUMNS)
    )("text")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return expand_struct(docs, counts).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch(counts_df: DataFrame) -> DataFrame:
    """Count documents per ``lang``, ``source``, ``rule`` and ``bucket``, excluding ``base_failed`` rows.

    To merge the sketches of two corpora, union their DataFrames.
    """

    def bucket_index(rule: QualityRule) -> Column:
        return F.ceil(
            F.log(F.greatest(_ratio(rule), F.lit(_MIN_BUCKET_VALUE)))
            / math.log(_BUCKET_GROWTH_FACTOR)
        )

    buckets = F.create_map(
        *[
            item
            for name, rule in RULES.items()
            for item in (F.lit(name), bucket_index(rule))
        ]
    )
    buckets_df = counts_df.filter(~F.col("base_failed")).select(
        "lang", "source", F.explode(buckets).alias("rule", "bucket")
    )
    return buckets_df.groupBy("lang", "source", "rule", "bucket").count()


def thresholds(
    sketches_df: DataFrame,
    iqr_multiplier: float = 3.0,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute each rule's ``limits`` per ``lang`` and ``source``.

    The limits are Tukey's fences, ``iqr_multiplier`` times the IQR beyond the quartiles.
    """
    group_cols = ["rule", "bucket", "lang", "source"]
    rollup = sketches_df.groupingSets(
        [group_cols, group_cols[:-1], group_cols[:-2]], *group_cols
    )
    rollup = rollup.agg(
        (F.grouping("lang") + F.grouping("source")).alias("level"),
        F.sum("count").alias("count"),
    )

    def estimate_quantile(q: float) -> Column:
        return (
            2
            * F.pow(
                F.lit(_BUCKET_GROWTH_FACTOR), F.percentile("bucket", q, F.col("count"))
            )
            / (_BUCKET_GROWTH_FACTOR + 1)
        )

    quartiles_df = rollup.groupBy("level", "lang", "source", "rule").agg(
        estimate_quantile(0.25).alias("lower"),
        estimate_quantile(0.75).alias("upper"),
        F.sum("count").alias("size"),
    )
    min_iqr = F.create_map(
        *[
            F.lit(item)
            for name, rule in RULES.items()
            for item in (name, rule.least_spread)
        ]
    )
    margin = iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), min_iqr[F.col("rule")]
    )
    bounds = F.struct(
        (F.col("lower") - margin).alias("low"), (F.col("upper") + margin).alias("high")
    )
    bounds_df = quartiles_df.filter(
        (F.col("size") >= min_group_size) | (F.col("level") == 2)
    ).groupBy("level", "lang", "source")
    bounds_df = stored(
        bounds_df.agg(
            F.map_from_entries(F.collect_list(F.struct("rule", bounds))).alias("limits")
        ),
        "fences",
    )

    groups_df = sketches_df.select("lang", "source").distinct()
    limits_by_level = []
    for level, level_cols in enumerate([("lang", "source"), ("lang",), ()]):
        join_keys = {
            name: (
                F.col(name) if name in level_cols else F.when(F.lit(False), F.col(name))
            )
            for name in ("lang", "source")
        }
        groups_df, struct_col = left_join_as_struct(
            groups_df, bounds_df, level=F.lit(level).cast("byte"), **join_keys
        )
        limits_by_level.append(F.col(struct_col)["limits"])
    return groups_df.select(
        "lang", "source", F.coalesce(*limits_by_level).alias("limits")
    )


def apply_quality_rules(
    counts_df: DataFrame, thresholds_df: DataFrame | None = None
) -> DataFrame:
    """Add ``broken_rules`` and ``kept`` to the output of ``with_text_counts``.

    A row is ``kept`` if it is not ``base_failed`` and violates no rule. ``thresholds_df`` is the output of
    ``thresholds``, computed from ``counts_df`` by default. Limits are inclusive. A null language or source forms its
    own group, and groups without limits are filtered on ``base_failed`` only.
    """
    if thresholds_df is None:
        thresholds_df = stored(
            thresholds(stored(sketch(counts_df), "sketches")), "thresholds"
        )
    joined_df, struct_col = left_join_as_struct(
        counts_df, thresholds_df, lang=F.col("lang"), source=F.col("source")
    )

    def flag_violation(rule_name: str, rule: QualityRule) -> Column:
        bounds = F.col(struct_col)["limits"][rule_name]
        return F.when(
            (_ratio(rule) > bounds["high"])
            | F.lit(rule.two_sided) & (_ratio(rule) < bounds["low"]),
            rule_name,
        )

    flagged_df = joined_df.withColumn(
        "broken_rules",
        F.array_compact(F.array(*[flag_violation(*entry) for entry in RULES.items()])),
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    ).drop(struct_col)


def _ratio(rule: QualityRule) -> Column:
    return F.try_divide(rule.part, rule.whole)


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray | list[int]]:
    words = arrays.TokenizedTexts(texts)
    encoded = arrays.to_utf8_bytes(texts)
    lines_by_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in encoded
    ]
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.spread(pc.utf8_length(words.vocabulary))),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": words.total(_repeated_window_mask(words)),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_capital_words": words.total(
            words.spread(pc.utf8_is_upper(words.vocabulary))
        ),
    }


def _repeated_window_mask(words: arrays.TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same text.

    Windows are grouped by text, then the groups are refined one word at a time, dropping singletons at each step.
    """
    starts = words.window_starts(REPEAT_WINDOW)
    group_ids = words.owner[starts]
    for offset in range(REPEAT_WINDOW):
        group_keys = group_ids * len(words.vocabulary) + words.ids[starts + offset]
        _, group_ids, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        starts = starts[group_sizes[group_ids] > 1]
        group_ids = group_ids[group_sizes[group_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
