"""Top-N product recommendations using item-based collaborative filtering (Deshpande and Karypis, 2004)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.defaults import TRAINING_CUTOFF
from shoptide.operators.cooccurrence import count_cooccurrences
from shoptide.operators.joins import join_dimension, union_by_name
from shoptide.operators.orders import dated_lines
from shoptide.operators.ranking import ranked, top_n_per_group
from shoptide.sources.tables import read_tables
from shoptide.workspace import staged

OFFERS = 10
NEIGHBOURS = 10
MIN_SHARED_BUYERS = 2
# Added to a SKU's buyer count to down-weight the neighbours of rare SKUs.
_SHRINKAGE = 10
# Scores are rounded to this many steps per unit, so that floating-point summation order doesn't affect the ranking.
_SCORE_STEPS = 1e12


def recommend(
    purchases: DataFrame, top_n: int = OFFERS, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return the ``top_n`` highest-scoring unpurchased SKUs for each ``user_id`` in ``purchases``.

    Each purchased SKU contributes a similarity to each of its nearest ``neighbours``: the share of its buyers who also
    bought that neighbour. A candidate's score is its summed similarity plus its share of all purchases. Candidates
    with no similarity rank by popularity, so considering ``top_n`` more best sellers than the user has purchased SKUs
    gives the same result as scoring the full catalogue.
    """
    user_skus = staged(
        purchases.select("user_id", "sku_id").dropna().distinct(), "holdings"
    )
    popularity = ranked(
        user_skus.groupBy("sku_id").agg(F.count("*").alias("buyers")),
        [],
        [F.desc("buyers"), "sku_id"],
    )

    top_pairs = count_cooccurrences(
        user_skus.toDF("basket", "sku_id"), MIN_SHARED_BUYERS, best=neighbours
    ).drop("rank")
    similarity = F.col("together") / (F.col("buyers") + _SHRINKAGE)
    similar_sku = F.struct(
        F.col("other_sku_id").alias("sku_id"), similarity.alias("vote")
    )
    similar_skus = (
        top_pairs.join(popularity, "sku_id")
        .groupBy("sku_id")
        .agg(F.collect_list(similar_sku).alias("votes"))
    )
    contributions = join_dimension(user_skus, similar_skus, "sku_id", "inner").select(
        "user_id", F.inline("votes")
    )

    ranks = F.explode(F.sequence(F.lit(1), F.col("count") + top_n)).alias("rank")
    best_sellers = (
        user_skus.groupBy("user_id")
        .count()
        .select("user_id", ranks)
        .join(popularity, "rank")
    )

    candidates = union_by_name(
        [
            contributions,
            best_sellers.select("user_id", "sku_id"),
            user_skus.withColumn("owned", F.lit(True)),
        ]
    )
    totals = candidates.groupBy("user_id", "sku_id").agg(
        F.sum("vote").alias("votes"), F.max("owned").alias("owned")
    )
    score = (
        F.rint(
            (F.zeroifnull("votes") + F.col("buyers") / max(user_skus.count(), 1))
            * _SCORE_STEPS
        )
        / _SCORE_STEPS
    )
    unpurchased = join_dimension(
        totals.filter(F.col("owned").isNull()), popularity.drop("rank"), "sku_id"
    )
    top_skus = top_n_per_group(
        unpurchased.withColumn("score", score),
        ["user_id"],
        [F.desc("score"), "sku_id"],
        top_n,
    )
    return top_skus.select("user_id", "rank", "sku_id", "score")


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    num: int = OFFERS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Recommend ``num`` SKUs per buyer from orders before ``cutoff``, using ``neighbours`` similar items per SKU."""
    lines = dated_lines(*read_tables(spark, data_dir, "order_info", "order_detail"))
    return recommend(
        lines.filter(F.col("create_date") < cutoff.isoformat()), num, neighbours
    )
