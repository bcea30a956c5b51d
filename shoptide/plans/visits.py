"""Clickstream analytics over historical logs: sessions, funnels, paths, PageRank and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.defaults import VALID_DATE_START, VALID_DATE_END
from shoptide.functions.labels import FUNNEL_STEPS
from shoptide.functions.times import MINUTE_MS, utc_date_string
from shoptide.operators.graphs import (
    SMALL_CHAIN_STATES,
    SMALL_GRAPH_EDGES,
    connected_components,
    page_rank,
    absorption_probabilities,
)
from shoptide.operators.joins import join_dimension
from shoptide.operators.logs import PAYMENT_PAGE, PRODUCT_PAGE, get_page_views
from shoptide.operators.scans import previous_non_null, scan
from shoptide.operators.sessions import (
    VIEW_ORDER,
    compute_funnel_depths,
    get_session_first_pages,
    page_steps,
    sessions,
)
from shoptide.sinks.tables import Table
from shoptide.sources.tables import read_table
from shoptide.workspace import new_scratch_path, staged

PATH_DEPTH = 5

# Maximum gap between consecutive product views that still forms a graph edge.
BROWSING_GAP_MINUTES = 30
RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def _read_page_views(
    spark: SparkSession, data_dir: str, since: date, until: date
) -> DataFrame:
    return get_page_views(read_table(spark, data_dir, "app_log"), since, until)


def sessions_table(spark: SparkSession, output: str) -> Table:
    """Return the sessions table: one row per session, partitioned by start date."""
    schema = (
        "first_seq BIGINT, mid STRING, start_ts BIGINT, end_ts BIGINT, page_count BIGINT, duration_ms BIGINT, "
        "entry_page STRING, exit_page STRING, ch STRING, uid STRING, dt STRING"
    )
    return Table(spark, f"{output}/sessions", schema, ["dt"])


def visit_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Write the sessions table and return each session with its duration, entry page and exit page."""
    table = sessions_table(spark, output or new_scratch_path(spark, "sessions"))
    table.replace(
        sessions(_read_page_views(spark, data_dir, since, until)).withColumn(
            "dt", utc_date_string(F.col("start_ts"))
        )
    )
    return table.scan().drop("dt")


def session_funnel(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Count the sessions per channel that reach each funnel step after completing the earlier steps in order."""
    depth_counts = (
        compute_funnel_depths(_read_page_views(spark, data_dir, since, until))
        .groupBy("ch", "depth")
        .count()
    )
    steps = depth_counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FUNNEL_STEPS))))
    )
    reached_count = F.when(F.col("depth") >= F.col("step"), F.col("count")).otherwise(0)
    return steps.groupBy("ch", "step").agg(
        F.sum("count").alias("all_sessions"), F.sum(reached_count).alias("reached")
    )


def session_paths(
    spark: SparkSession,
    data_dir: str,
    depth: int = PATH_DEPTH,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Count sessions, devices and paid sessions per path, where a path is a session's first ``depth`` pages."""
    paths = get_session_first_pages(
        _read_page_views(spark, data_dir, since, until), depth
    )
    return paths.groupBy(F.array_join("pages", ">").alias("path")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("mid").alias("devices"),
        F.count_if("paid").alias("paid_sessions"),
    )


def page_payment_chance(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
    small_chain_states: int = SMALL_CHAIN_STATES,
) -> DataFrame:
    """Compute each page's probability of reaching payment before exit, using one Markov chain per channel."""
    counts = (
        page_steps(_read_page_views(spark, data_dir, since, until))
        .groupBy("ch", "from_page", "page_id")
        .count()
    )
    # JSON-encode the channel so that a null channel still works as a join key.
    counts = staged(counts.withColumn("chain", F.to_json(F.array("ch"))), "page-steps")
    pages = counts.groupBy(F.col("page_id").alias("state"), "chain", "ch").agg(
        F.sum("count").alias("view_count")
    )
    edges = counts.select(
        F.col("from_page").alias("state"),
        "chain",
        F.col("page_id").alias("target"),
        "count",
    )
    transition_prob = F.zeroifnull(F.col("count") / F.col("view_count")).alias("share")
    transitions = pages.join(edges, ["state", "chain"], "left").select(
        "chain", "state", "target", transition_prob
    )
    payment_probs = pages.join(
        absorption_probabilities(transitions, PAYMENT_PAGE, small_chain_states),
        ["state", "chain"],
    )
    return payment_probs.select(
        "ch", F.col("state").alias("page_id"), "view_count", "chance"
    )


def sku_browse_rank(
    spark: SparkSession,
    data_dir: str,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Compute PageRank for every viewed product, using each device's consecutive product views as edges."""
    views = (
        _read_page_views(spark, data_dir, since, until)
        .filter(F.col("page_id") == PRODUCT_PAGE)
        .dropna(subset="item")
    )
    item, ts = F.col("item"), F.col("ts")
    projected = views.select("mid", *VIEW_ORDER, item)
    lagged = scan(
        projected,
        ["mid"],
        VIEW_ORDER,
        last_item=previous_non_null(item),
        last_ts=previous_non_null(ts),
    )
    is_edge = (F.col("last_item") != item) & (
        ts - F.col("last_ts") <= BROWSING_GAP_MINUTES * MINUTE_MS
    )
    edges = lagged.groupBy(
        F.when(is_edge, F.col("last_item")).alias("source"), item.alias("target")
    )
    edges = staged(edges.agg(F.count("*").alias("weight")), "product-steps")
    nodes = edges.select(F.col("target").alias("node")).distinct()
    return page_rank(
        nodes, edges.dropna(subset="source"), RANK_ITERATIONS, RANK_DAMPING
    ).toDF("item", "score")


def visitor_identity_groups(
    spark: SparkSession, data_dir: str, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Assign each device to an identity group: its connected component in the device-account sign-in graph."""
    log = read_table(spark, data_dir, "app_log").filter(F.col("mid") != "")
    sign_ins = staged(
        log.select("mid", F.nullif("uid", F.lit("")).alias("uid")).distinct(),
        "sign-ins",
    )
    device_accounts = sign_ins.dropna(subset="uid")
    # Represent each account by one of its devices (the anchor), so the graph has only device nodes.
    anchors = device_accounts.groupBy("uid").agg(F.min("mid").alias("anchor"))
    device_anchors = join_dimension(sign_ins, anchors, "uid")
    components = connected_components(
        device_anchors.select(F.col("anchor").alias("a"), F.col("mid").alias("b")),
        small_graph_edges,
    )

    devices = device_anchors.groupBy("mid").agg(
        F.count_if(F.col("mid") == F.col("anchor")).alias("accounts")
    )
    devices = devices.join(components.withColumnRenamed("node", "mid"), "mid", "left")
    devices = staged(devices.withColumn("root", F.coalesce("root", "mid")), "devices")
    groups = devices.groupBy("root").agg(
        F.min("mid").alias("group_mid"),
        F.count("*").alias("device_count"),
        F.sum("accounts").alias("account_count"),
    )
    return join_dimension(devices, groups, "root").select(
        "mid", "group_mid", "device_count", "account_count"
    )
