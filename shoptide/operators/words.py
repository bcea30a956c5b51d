"""Chinese word segmentation: learn a dictionary from product names and use it to tokenize them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.text import HAN_PATTERN, WORD_CHAR_PATTERN, terms
from shoptide.operators.joins import join_dimension
from shoptide.workspace import staged

MAX_WORD_LENGTH = 4
MIN_ACCESSOR_VARIETY = 2


def _explode_han_runs(text_col: str) -> Column:
    return F.explode(F.regexp_extract_all(text_col, F.lit(f"{HAN_PATTERN}+"), 0))


def _explode_ngrams(runs: DataFrame, max_length: int) -> DataFrame:
    """Explode ``run`` into n-grams (``piece``) of two to ``max_length`` characters, with their adjacent characters."""
    chars = F.col("signs")
    start = F.col("start")
    size = F.col("size")
    spans = (
        runs.withColumn("signs", F.regexp_extract_all("run", F.lit(HAN_PATTERN), 0))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size(chars) - 1)))
        .withColumn("size", F.explode(F.lit(list(range(2, max(max_length, 2) + 1)))))
    )
    return spans.filter(start + size <= F.size(chars)).withColumns(
        {
            "piece": F.array_join(F.slice(chars, start + 1, size), ""),
            "before": F.get(chars, start - 1),
            "after": F.get(chars, start + size),
        }
    )


def discover_words(
    texts: DataFrame, text_col: str, max_length: int = MAX_WORD_LENGTH
) -> DataFrame:
    """Extract likely words of up to ``max_length`` Han characters from ``text_col`` into a ``word`` column.

    A candidate needs enough distinct adjacent characters on both sides, with each run boundary counted as distinct.
    Its score (``strength``) is that variety times its length, and must exceed the combined score of every two-way
    split (accessor variety: Feng, Chen, Deng and Zheng, 2004).
    """

    def count_accessors(side: str) -> Column:
        return F.count_distinct(side) + F.count_if(F.col(side).isNull())

    by_ngram = _explode_ngrams(
        texts.select(_explode_han_runs(text_col).alias("run")).distinct(), max_length
    ).groupBy("piece")
    ngram_varieties = by_ngram.agg(
        F.least(count_accessors("before"), count_accessors("after")).alias("variety")
    )
    score = (F.col("variety") * F.length("piece")).alias("strength")
    candidates = staged(
        ngram_varieties.filter(F.col("variety") >= MIN_ACCESSOR_VARIETY).select(
            "piece", score
        ),
        "candidate-words",
    )

    word, split_pos = F.col("word"), F.col("cut")
    parts = (
        candidates.toDF("word", "as_whole")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length(word) - 1)))
        .withColumn(
            "piece",
            F.explode(F.array(F.left(word, split_pos), F.substr(word, split_pos + 1))),
        )
    )
    split_scores = (
        join_dimension(parts, candidates, "piece")
        .groupBy(word, "as_whole", split_pos)
        .agg(F.sum("strength").alias("in_parts"))
    )
    outscores_all_splits = F.bool_and(F.col("as_whole") > F.zeroifnull("in_parts"))
    return (
        split_scores.groupBy(word)
        .agg(outscores_all_splits.alias("holds"))
        .filter("holds")
        .select(word)
    )


def segment_words(
    texts: DataFrame,
    text_col: str,
    dictionary: DataFrame,
    max_length: int = MAX_WORD_LENGTH,
) -> DataFrame:
    """Tokenize ``text_col``, whose values must be unique, into ``terms``, grouping Han characters into words.

    Uses forward maximum matching against ``dictionary``; the characters between two known words form one
    out-of-vocabulary word. The dictionary is applied with a join, so it can be any size. ``max_length`` is the
    length of its longest word.
    """
    ngrams = _explode_ngrams(
        texts.select(text_col, _explode_han_runs(text_col).alias("run")), max_length
    )
    known_words = ngrams.select(text_col, F.col("piece").alias("word")).join(
        dictionary, "word", "left_semi"
    )
    # Sort descending so the regex alternation tries each word before any of its prefixes.
    alternations = known_words.groupBy(text_col).agg(
        F.array_join(F.sort_array(F.collect_set("word"), asc=False), "|").alias(
            "choice"
        )
    )
    alternation = F.coalesce("choice", F.lit("(?!)"))
    pattern = F.format_string(
        f"%1$s|(?:(?!%1$s){HAN_PATTERN})++|{WORD_CHAR_PATTERN}+", alternation
    )
    return (
        texts.join(alternations, text_col, "left")
        .withColumn("terms", terms(F.col(text_col), pattern))
        .drop("choice")
    )


def weighted_word_count(tokens: Column, word: str) -> Column:
    """Count ``word`` in ``tokens``. A longer Chinese term containing it contributes ``len(word) / len(term)``."""

    def add_term_weight(acc: Column, term: Column) -> Column:
        is_partial_match = term.contains(word) & term.rlike(HAN_PATTERN)
        return acc + F.when(term == word, 1.0).when(
            is_partial_match, len(word) / F.length(term)
        ).otherwise(0.0)

    return F.aggregate(tokens, F.lit(0.0), add_term_weight)
