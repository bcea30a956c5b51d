"""Market basket analysis. A basket is the set of SKUs in one order, with no size limit."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.parsing import optimization_barrier
from shoptide.operators.cooccurrence import count_cooccurrences
from shoptide.operators.joins import join_dimension, union_by_name
from shoptide.operators.ranking import get_latest_messages
from shoptide.sources.tables import read_table
from shoptide.workspace import staged

PARTNERS = 5
MIN_TOGETHER = 2

# Minimum support: a frequent itemset appears in at least MIN_BASKETS baskets and 1 / ONE_BASKET_IN of all baskets.
MIN_BASKETS = 3
ONE_BASKET_IN = 2000
LARGEST_SET = 4
# Prefix expansion for baskets larger than this is split across multiple tasks.
BRANCHES_PER_TASK = 64


def _read_basket_items(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return the distinct (``basket``, ``sku_id``) rows and the number of baskets."""
    order_lines = get_latest_messages(read_table(spark, data_dir, "order_detail"))
    basket_items = staged(
        order_lines.select(F.col("order_id").alias("basket"), "sku_id")
        .dropna()
        .distinct(),
        "holdings",
    )
    return basket_items, basket_items.select("basket").distinct().count()


def sku_pair_affinity(
    spark: SparkSession, data_dir: str, num: int = PARTNERS
) -> DataFrame:
    """Return the top ``num`` co-purchased SKUs for each SKU, with confidence and lift."""
    basket_items, basket_count = _read_basket_items(spark, data_dir)
    sku_counts = basket_items.groupBy("sku_id").count()
    pairs = count_cooccurrences(basket_items, MIN_TOGETHER, best=num)
    pairs = join_dimension(pairs, sku_counts.toDF("sku_id", "own_baskets"), "sku_id")
    pairs = join_dimension(
        pairs, sku_counts.toDF("other_sku_id", "other_baskets"), "other_sku_id"
    )
    confidence = F.col("together") / F.col("own_baskets")
    lift = confidence * basket_count / F.col("other_baskets")
    columns = ["sku_id", "rank", "other_sku_id", "together"]
    return pairs.select(*columns, confidence.alias("confidence"), lift.alias("lift"))


def find_frequent_itemsets(
    basket_items: DataFrame, at_least: int, largest: int
) -> DataFrame:
    """Return sorted itemsets (``skus``) of size two to ``largest`` with a support count (``baskets``) >= ``at_least``.

    Itemsets grow by one SKU per iteration. Each basket is projected to a frequent ``prefix`` and a suffix (``rest``)
    of SKUs known to extend that prefix to a frequent itemset, so even a very large basket only generates candidates
    that are the union of two frequent itemsets. Identical projections are merged in every iteration.
    """
    pairs = count_cooccurrences(basket_items, at_least).filter(
        F.col("sku_id") < F.col("other_sku_id")
    )
    level = staged(
        pairs.withColumn("sku_id", F.array("sku_id")).toDF("prefix", "last", "baskets"),
        "sets",
    )

    paired_skus = level.select(
        F.explode(F.array_append("prefix", F.col("last"))).alias("sku_id")
    ).distinct()
    sorted_skus = F.sort_array(F.collect_list("sku_id"))
    baskets = (
        join_dimension(basket_items, paired_skus, "sku_id", "left_semi")
        .groupBy("basket")
        .agg(sorted_skus.alias("rest"))
    )
    projections = baskets.select(
        F.lit([]).cast("array<bigint>").alias("prefix"),
        "rest",
        F.lit(1).alias("baskets"),
    )

    levels = [level]
    for _ in range(largest - 2):
        projections = _expand_and_prune(projections, levels[-1])
        candidates = _expand_prefixes(projections).select(
            "prefix", F.explode("rest").alias("last"), "baskets"
        )
        support_counts = candidates.groupBy("prefix", "last").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(
            staged(support_counts.filter(F.col("baskets") >= at_least), "sets")
        )
    return union_by_name(levels).select(
        F.array_append("prefix", F.col("last")).alias("skus"), "baskets"
    )


def _expand_prefixes(projections: DataFrame) -> DataFrame:
    """Emit a row for each SKU in ``rest`` but the last, appending it to ``prefix`` and keeping the SKUs after it.

    Output size is quadratic in basket size, so large baskets are first salted (``lane``) to spread them across tasks.
    """
    max_index = F.size("rest") - 2
    num_salts = F.ceil(F.size("rest") / BRANCHES_PER_TASK).cast("int")
    salt = F.explode(F.sequence(F.lit(0), F.least(num_salts - 1, max_index)))
    num_partitions = int(
        projections.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = (
        projections.filter(max_index >= 0)
        .withColumn("lane", salt)
        .repartition(num_partitions, "prefix", "rest", "lane")
    )
    exploded = salted.withColumn(
        "place", F.explode(F.sequence("lane", max_index, num_salts))
    )
    return exploded.select(
        F.array_append("prefix", F.get("rest", "place")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )


def _expand_and_prune(projections: DataFrame, level: DataFrame) -> DataFrame:
    """Expand prefixes, prune ``rest`` to the extensions in ``level``, and keep rows that can yield a larger itemset."""
    extensions = level.groupBy("prefix").agg(F.collect_list("last").alias("allowed"))
    expanded = join_dimension(
        _expand_prefixes(projections).filter(F.size("rest") > 1),
        extensions,
        "prefix",
        "inner",
    )
    pruned = expanded.withColumn(
        "rest", optimization_barrier(F.array_intersect("rest", "allowed"))
    )
    return (
        pruned.filter(F.size("rest") > 1)
        .groupBy("prefix", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )


def frequent_sku_sets(
    spark: SparkSession,
    data_dir: str,
    one_basket_in: int = ONE_BASKET_IN,
    largest: int = LARGEST_SET,
) -> DataFrame:
    """Return frequent itemsets of two to ``largest`` SKUs as candidates for product bundles."""
    basket_items, basket_count = _read_basket_items(spark, data_dir)
    min_support_count = max(MIN_BASKETS, ceil(basket_count / one_basket_in))
    return find_frequent_itemsets(basket_items, min_support_count, largest).select(
        F.array_join(F.col("skus").cast("array<string>"), ",").alias("sku_ids"),
        F.size("skus").alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )
