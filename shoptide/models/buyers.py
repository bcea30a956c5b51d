"""Buyer models: RFM segmentation, gender imputation and repeat-purchase propensity."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.defaults import AS_OF, HORIZON_DAYS, TRAINING_CUTOFF
from shoptide.functions.parsing import is_finite
from shoptide.models.logistic import fit_logistic_regression
from shoptide.operators.joins import join_dimension
from shoptide.operators.logs import CART_PAGE, get_page_views
from shoptide.operators.orders import (
    get_latest_dated_orders,
    join_order_lines,
    with_product,
)
from shoptide.operators.ranking import get_latest_messages
from shoptide.session import together
from shoptide.sources.tables import read_table, read_tables
from shoptide.workspace import staged

SEGMENTS = 5
_GRID_DECIMALS = 2
_SEEDS = (1, 2, 3)

TASTE_ATTRIBUTES = ("category_name", "tm_name")
HELD_OUT_ONE_IN = 5
# Pseudo-count of neutral order lines added to every buyer, to reduce the weight of a single purchase.
_NEUTRAL_LINES = 3

BROWSING_DAYS = 28


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale ``features`` to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.agg(
        *[F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in features]
    ).first()
    return [
        (c - mean) / stddev if has_variance else F.lit(0.0)
        for c, (mean, stddev, has_variance) in zip(features, stats)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], count: int
) -> list[list[float]]:
    """Return the lowest-cost k-means centroids across seeds. Points are binned to a grid to bound the training size."""
    cells = df.groupBy(
        F.array(*[F.round(feature, _GRID_DECIMALS) for feature in features]).alias(
            "cell"
        )
    ).count()
    cells = staged(cells.orderBy("cell"), "grid")
    if len(first_cells := cells.take(count + 1)) <= count:
        return [cell for cell, _ in first_cells] or [[0.0] * len(features)]
    cells = cells.withColumn("features", array_to_vector("cell"))
    kmeans = KMeans(
        k=count, weightCol="count", initMode="random", maxIter=100, tol=0.01
    )
    models = together(
        df.sparkSession,
        *[partial(kmeans.fit, cells, {kmeans.seed: seed}) for seed in _SEEDS],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def buyer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, segments: int = SEGMENTS
) -> DataFrame:
    """Return each buyer's recency, order count, spend and k-means segment. Segments are numbered by ascending spend."""
    orders = get_latest_dated_orders(read_table(spark, data_dir, "order_info")).filter(
        F.col("create_date") < as_of.isoformat()
    )
    total = F.col("total_amount")
    buyers = (
        orders.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.min(
                F.datediff(F.lit(as_of), F.col("create_date").try_cast("date"))
            ).alias("recency_days"),
            F.count("*").alias("order_count"),
            F.zeroifnull(F.sum(F.when(is_finite(total), total))).alias("amount"),
        )
    )
    buyers = staged(buyers, "buyers")
    log_spend = F.log1p(F.greatest("amount", F.lit(0.0)))
    features = _standardize_features(
        buyers, [log_spend, F.log1p("order_count"), F.col("recency_days")]
    )
    distances = [
        F.struct(
            sum((x - c) * (x - c) for x, c in zip(features, centroid)),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(
            sorted(_fit_centroids(buyers, features, segments))
        )
    ]
    return buyers.withColumn("segment", F.array_min(F.array(*distances))["segment"])


def buyer_gender_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each buyer is male from the categories and brands purchased.

    Each category and brand is encoded as the log ratio of its shares of men's and women's purchases. Logistic
    regression then maps a buyer's mean log ratio to a probability. Buyers whose ``role`` is ``train`` are used for
    training, and those with ``test`` are held out for evaluation.
    """
    orders, lines, users, skus = read_tables(
        spark, data_dir, "order_info", "order_detail", "user_info", "sku_info"
    )
    gender = F.col("gender")
    is_held_out = F.col("id") % HELD_OUT_ONE_IN == 0
    role = F.when(
        gender.isin("M", "F"), F.when(is_held_out, "test").otherwise("train")
    ).otherwise("unknown")
    labels = users.select("id", role, F.when(role == "train", gender == "M")).toDF(
        "user_id", "role", "is_male"
    )

    purchases = with_product(
        join_order_lines(get_latest_messages(orders), lines), skus, *TASTE_ATTRIBUTES
    )
    traits = F.array(
        *[F.concat_ws("=", F.lit(name), name) for name in TASTE_ATTRIBUTES]
    )
    trait_counts = (
        purchases.select("user_id", F.explode(traits).alias("trait"))
        .groupBy("user_id", "trait")
        .count()
    )
    trait_counts = staged(trait_counts.join(labels, "user_id"), "tastes")

    smoothed_count = F.sum("count") + _NEUTRAL_LINES * len(TASTE_ATTRIBUTES)
    mean_log_ratio = (
        F.sum(F.col("count") * F.zeroifnull("leaning")) / smoothed_count
    ).alias("leaning")
    buyers = (
        join_dimension(trait_counts, _trait_log_ratios(trait_counts), "trait")
        .groupBy(*labels.columns)
        .agg(mean_log_ratio)
    )
    buyers = staged(buyers, "buyers")
    p_male = fit_logistic_regression(
        buyers.dropna(subset="is_male"), [F.col("leaning")], F.col("is_male")
    )
    return buyers.select("user_id", "role", p_male.alias("p_male"))


def _trait_log_ratios(trait_counts: DataFrame) -> DataFrame:
    """Compute each trait's smoothed log ratio. Counts are log-scaled so that wholesale accounts don't dominate."""
    log_count = F.log1p("count")
    is_male = F.col("is_male")
    sums = [
        1 + F.zeroifnull(F.sum(F.when(condition, log_count)))
        for condition in (is_male, ~is_male)
    ]
    log_ratio = F.log(sums[0] / sums[1]).alias("leaning")
    ratios = trait_counts.dropna(subset="is_male").groupBy("trait").agg(log_ratio)
    return ratios.withColumn(
        "leaning", F.col("leaning") - trait_counts.agg(log_ratio).scalar()
    )


def _build_buyer_features(
    orders: DataFrame,
    log: DataFrame,
    cutoffs: list[date],
    horizon_days: int,
    browsing_days: int,
) -> DataFrame:
    """Build point-in-time features per ``cutoff`` and existing buyer, with an ``ordered`` label for the horizon."""
    age_days = F.datediff("cutoff", "date")
    is_past = age_days >= 1
    is_recent = age_days.between(1, horizon_days)

    def explode_cutoffs(df: DataFrame) -> DataFrame:
        return df.withColumn("cutoff", F.explode(F.lit(cutoffs)))

    dated_orders = orders.dropna(subset="user_id").withColumn(
        "date", F.col("create_date").try_cast("date")
    )
    order_features = (
        explode_cutoffs(dated_orders)
        .groupBy(F.col("user_id").cast("string").alias("uid"), "cutoff")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.count_if(is_recent).alias("recent_orders"),
            F.min(F.when(is_past, age_days)).alias("days_since_order"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("ordered"),
        )
    )
    views = get_page_views(
        log, min(cutoffs) - timedelta(days=browsing_days), max(cutoffs)
    )
    view_features = (
        explode_cutoffs(views)
        .filter(age_days.between(1, browsing_days))
        .groupBy("uid", "cutoff")
        .agg(
            F.count("*").alias("views"),
            F.count_if(is_recent).alias("recent_views"),
            F.count_if(F.col("page_id") == CART_PAGE).alias("cart_views"),
            F.min(age_days).alias("days_since_view"),
        )
    )
    buyer_features = order_features.filter(F.col("past_orders") > 0).join(
        view_features, ["uid", "cutoff"], "left"
    )
    return buyer_features.fillna({"days_since_view": browsing_days + 1}).fillna(0)


def next_week_order_chance(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    browsing_days: int = BROWSING_DAYS,
) -> DataFrame:
    """Return each existing buyer's probability (``chance``) of ordering in the week from ``cutoff``, and the outcome.

    The model is trained on a cutoff one week earlier, to avoid leaking data from ``cutoff`` onward.
    Features cover all prior orders and the page views of the last ``browsing_days``.
    """
    order_messages, log = read_tables(spark, data_dir, "order_info", "app_log")
    train_cutoff = cutoff - timedelta(days=horizon_days)
    orders = get_latest_dated_orders(order_messages)
    dataset = staged(
        _build_buyer_features(
            orders, log, [train_cutoff, cutoff], horizon_days, browsing_days
        ),
        "habits",
    )
    features = [
        F.log1p(name)
        for name in dataset.columns
        if name not in ("uid", "cutoff", "ordered")
    ]
    probability = fit_logistic_regression(
        dataset.filter(F.col("cutoff") == train_cutoff), features, F.col("ordered")
    )
    return dataset.filter(F.col("cutoff") == cutoff).select(
        F.col("uid").cast("bigint").alias("user_id"),
        "past_orders",
        "ordered",
        probability.alias("chance"),
    )
