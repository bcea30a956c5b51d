"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Training first extends the seed lexicon with words and stems specific to texts labelled toxic, and removes seed words
that mostly occur in clean texts. Each example's features use an out-of-fold lexicon, so the trees see lexicon hits as
they would occur on unseen text. One fold is also held out from tree training and used for calibration.
"""

import warnings
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.frames import unique_column_name, chunked_text_udf, working_tables
from shoptide.llm.toxicity_features import (
    EVIDENCE_LEVELS,
    SEED_LEXICON,
    feature_rows,
    lexicon_terms,
    whole_word_term,
)
from shoptide.operators.joins import union_by_name

MAX_EXAMPLES = 30_000
NUM_FOLDS = 5

# A term's precision must close at least this fraction of the gap between the toxic base rate and 1.
_MIN_GAIN = 0.75
_CERTAIN_EVIDENCE = float("inf")
# Minimum fraction of examples per leaf, so that a few mislabelled examples cannot form their own leaf.
_MIN_LEAF_FRACTION = 0.01
_SHINGLE_WORDS = 5
# Pseudo-count that smooths each calibration bin toward its raw score, limiting the effect of a single noisy label.
_PRIOR_EXAMPLES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer. If training lacked a class, ``trees`` is None and all texts score ``toxic_share``."""

    toxic_share: float
    lexicon: Mapping[str, float] = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 if the score is at least 0.5.

        Null text is scored as empty, and identical texts get identical scores. Other columns are preserved unless an
        output column has the same name. Empty input produces empty output.
        """
        scored_df, score_col = self._with_score(docs)
        return scored_df.withColumns(
            {
                "score": F.col(score_col),
                "predicted": (F.col(score_col) >= 0.5).cast("int"),
            }
        ).drop(score_col)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        scored_df, score_col = self._with_score(docs)
        return scored_df.filter(F.col(score_col) < threshold).drop(score_col)

    def _with_score(self, docs: DataFrame) -> tuple[DataFrame, str]:
        features_col, raw_score_col, score_col = (
            unique_column_name(docs, name)
            for name in ("features", "votes", "calibrated")
        )
        if self.trees is None:
            return docs.withColumn(score_col, F.lit(self.toxic_share)), score_col
        scored_df = _with_raw_scores(
            docs.withColumn(features_col, _feature_vector(self.lexicon)),
            self.trees,
            features_col,
            raw_score_col,
        )
        params = {
            self.calibration.featuresCol: raw_score_col,
            self.calibration.predictionCol: score_col,
        }
        return (
            self.calibration.transform(scored_df, params).drop(
                features_col, raw_score_col
            ),
            score_col,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 16,
    seed: int = 0,
    max_terms: int | None = None,
) -> ToxicityModel:
    """Train on the documents that have a ``toxic`` label of 0 or 1 in ``labels``, joined on ``doc_id``.

    Up to ``max_examples`` rows are sampled by seeded hash, with duplicated ids sampled last. Null ids and labels are
    ignored, an id with both labels counts as toxic, and near duplicates with the same label count once.

    By default the lexicon includes every discriminative term in the examples. Setting ``max_terms`` keeps only the
    strongest terms and warns if any are dropped.
    """
    with working_tables(docs.sparkSession) as stage:
        examples = stage(
            _sample_training_examples(docs, labels, max_examples, seed), "examples"
        )
        class_counts = np.zeros((NUM_FOLDS, 2), np.int64)
        for fold, toxic, count in examples.groupBy("fold", "toxic").count().collect():
            class_counts[fold, toxic] = count
        base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if not class_counts[1:].sum(axis=0).all():
            return ToxicityModel(base_rate)

        *out_of_fold_lexicons, lexicon = _learn_lexicons(examples, base_rate, max_terms)
        features_df = union_by_name(
            examples.filter(F.col("fold") == fold).select(
                "family",
                "fold",
                "toxic",
                _feature_vector(fold_lexicon).alias("features"),
            )
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        )
        # The sample is only a few megabytes. One sorted partition keeps rounding, and so tie-breaking, deterministic.
        features_df = stage(
            features_df.repartition(1).sortWithinPartitions("family", "toxic"),
            "features",
        )
        gbt = GBTClassifier(
            labelCol="toxic",
            maxIter=trees,
            maxDepth=3,
            maxBins=128,
            stepSize=0.3,
            seed=seed,
        )
        gbt.setParams(
            minInstancesPerNode=3, minWeightFractionPerNode=_MIN_LEAF_FRACTION
        )
        model = gbt.fit(features_df.filter("fold > 0"))
        calibrator = _fit_calibrator(
            _with_raw_scores(features_df.filter("fold = 0"), model, "features", "votes")
        )
        return ToxicityModel(base_rate, lexicon, model, calibrator)


def held_out() -> Column:
    """Return a boolean column marking the 20% of ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _feature_vector(lexicon: Mapping[str, float]) -> Column:
    return array_to_vector(
        chunked_text_udf(partial(feature_rows, lexicon=lexicon), "ARRAY<DOUBLE>")(
            "text"
        )
    )


def _with_raw_scores(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, raw_score_col: str
) -> DataFrame:
    params = {trees.featuresCol: features_col, trees.probabilityCol: raw_score_col}
    scored_df = trees.transform(
        df, params | {trees.rawPredictionCol: "", trees.predictionCol: ""}
    )
    return scored_df.withColumn(raw_score_col, vector_to_array(F.col(raw_score_col))[1])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample one ``text`` per label and near-duplicate cluster, and assign it a ``fold``.

    Clusters are keyed by ``family``, the text's minimum shingle hash (MinHash).
    """

    def compute_minhash(texts: pa.Array) -> np.ndarray:
        words = arrays.TokenizedTexts(texts)
        starts = words.window_starts(_SHINGLE_WORDS)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        hashes = arrays.rolling_hashes(words.hashes(), _SHINGLE_WORDS).view(np.int64)
        np.minimum.at(min_hashes, words.owner[starts], hashes[starts])
        return np.ma.masked_array(min_hashes, words.counts < _SHINGLE_WORDS)

    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.groupBy("doc_id").count(), "doc_id")
    )
    order_cols = ["count", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    candidates_df = (
        valid_labels.orderBy(*order_cols)
        .limit(max_examples)
        .withColumn("rows", F.sum("count").over(Window.orderBy(*order_cols)))
    )
    sampled_labels = candidates_df.filter(F.col("rows") <= max_examples).select(
        "doc_id", "toxic"
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    cluster_key = F.coalesce(
        chunked_text_udf(compute_minhash, "LONG")("text"), F.xxhash64("text")
    )
    examples = (
        labelled_docs.withColumn("family", cluster_key)
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return examples.withColumn(
        "fold", F.pmod(F.xxhash64("family", F.lit(seed)), F.lit(NUM_FOLDS))
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by label and fold, one chunk of examples at a time."""
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in arrays.iter_chunk_slices(batch["text"], 1 << 22)
    ):
        words = arrays.TokenizedTexts(chunk["text"].fill_null(""))
        if not len(words.ids):
            continue
        terms = lexicon_terms(words.vocabulary).dictionary_encode()
        word_ids, text_ids = np.divmod(
            arrays.distinct(words.ids * len(chunk) + words.owner), len(chunk)
        )
        term_ids_by_word = (
            terms.indices.to_numpy().astype(np.int64).reshape(-1, len(words.vocabulary))
        )
        term_ids, text_ids = np.divmod(
            arrays.distinct(term_ids_by_word[:, word_ids] * len(chunk) + text_ids),
            len(chunk),
        )
        group_ids = (chunk["toxic"].to_numpy() * NUM_FOLDS + chunk["fold"].to_numpy())[
            text_ids
        ]
        counts = np.bincount(
            group_ids * len(terms.dictionary) + term_ids,
            minlength=2 * NUM_FOLDS * len(terms.dictionary),
        )
        yield pa.record_batch(
            [terms.dictionary, *counts.reshape(2 * NUM_FOLDS, -1)],
            ["term", *_count_column_names()],
        )


def _count_column_names() -> list[str]:
    return [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]


def _learn_lexicons(
    examples: DataFrame, base_rate: float, max_terms: int | None
) -> list[dict[str, float]]:
    """Learn one out-of-fold lexicon per fold, followed by one from all folds.

    A term's evidence is its log-likelihood ratio against the base rate.
    """

    def compute_evidence(excluded_fold: int) -> Column:
        folds = [fold for fold in range(NUM_FOLDS) if fold != excluded_fold]
        n_clean, n_toxic = (
            sum(F.col(f"{label}_{fold}") for fold in folds)
            for label in ("clean", "toxic")
        )
        precision = F.try_divide(n_toxic, n_toxic + n_clean)
        clean_llr = F.zeroifnull(n_clean * F.log((1 - precision) / (1 - base_rate)))
        is_discriminative = precision >= base_rate + _MIN_GAIN * (1 - base_rate)
        is_benign_seed = (n_clean > n_toxic) & F.col("term").isin(
            [whole_word_term(word) for word in SEED_LEXICON]
        )
        return (
            F.when(
                is_discriminative, n_toxic * F.log(precision / base_rate) + clean_llr
            )
            .when(is_benign_seed, -_CERTAIN_EVIDENCE)
            .otherwise(0.0)
        )

    schema = ", ".join(
        ["term STRING", *[f"{name} LONG" for name in _count_column_names()]]
    )
    counts_df = examples.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        _count_terms, schema
    )
    counts_df = counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in _count_column_names()]
    )
    evidence_df = counts_df.select(
        "term", F.array(*map(compute_evidence, range(NUM_FOLDS + 1))).alias("evidence")
    )
    max_abs_evidence = F.greatest(F.array_max("evidence"), -F.array_min("evidence"))
    ranked_df = evidence_df.filter(max_abs_evidence >= EVIDENCE_LEVELS[0]).orderBy(
        max_abs_evidence.desc(), "term"
    )
    rows = (
        ranked_df if max_terms is None else ranked_df.limit(max_terms + 1)
    ).collect()
    if max_terms is not None and len(rows) > max_terms:
        warnings.warn(
            f"the lexicon is cut to max_terms = {max_terms}; weaker terms won't count as hits",
            stacklevel=3,
        )
        rows = rows[:max_terms]
    return [
        {term: evidence[i] for term, evidence in rows if evidence[i]}
        for i in range(NUM_FOLDS + 1)
    ]


def _fit_calibrator(scored_df: DataFrame) -> IsotonicRegressionModel:
    bins_df = scored_df.groupBy(F.round("votes", 2).alias("votes")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")
    )
    endpoints_df = scored_df.sparkSession.range(2).select(
        F.col("id").cast("double"), F.lit(0), F.lit(0)
    )
    weight = F.col("n") + _PRIOR_EXAMPLES
    smoothed_rate = (F.col("toxic") + _PRIOR_EXAMPLES * F.col("votes")) / weight
    calibration_df = (
        bins_df.union(endpoints_df)
        .select("votes", smoothed_rate.alias("label"), weight.alias("weight"))
        .repartition(1)
    )
    return IsotonicRegression(featuresCol="votes", weightCol="weight").fit(
        calibration_df
    )
