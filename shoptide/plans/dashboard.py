"""Nightly dashboard refresh: build all fifteen panels from shared aggregates and publish them as one snapshot."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide import files
from shoptide.defaults import (
    AS_OF,
    CHART_BARS,
    VALID_DATE_START,
    VALID_DATE_END,
    REPORT_WINDOW_DAYS,
)
from shoptide.functions.labels import FUNNEL_STEPS
from shoptide.operators.joins import union_by_name
from shoptide.operators.orders import get_latest_dated_orders
from shoptide.operators.periods import Period
from shoptide.plans import trade_panels as trade
from shoptide.plans import traffic_panels as traffic
from shoptide.session import together
from shoptide.sources.tables import read_tables
from shoptide.workspace import new_scratch_path, staged

FIGURE = (
    "as_of STRING, panel STRING, days INT, labels STRING, metric STRING, value DOUBLE"
)

# Numeric panel columns that are labels rather than metrics.
_NUMERIC_LABELS = ("rank", "step", "spu_id")


def build_panels(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    num: int,
    since: date,
    until: date,
) -> list[tuple[str, DataFrame]]:
    """Build each panel's (name, DataFrame) from shared staged aggregates. The flow chart has two: links and nodes."""
    tables = ["order_info", "order_detail", "user_info", "sku_info", "base_province"]
    order_messages, line_messages, users, skus, provinces = read_tables(
        spark, data_dir, *tables
    )
    views = traffic.read_weighted_views(spark, data_dir, since, period.as_of)
    view_count = F.count("*").alias("views")
    funnel_page = F.when(F.col("page_id").isin(*FUNNEL_STEPS), F.col("page_id")).alias(
        "page_id"
    )

    orders = get_latest_dated_orders(order_messages)
    summaries = {
        "views-by-page": views.groupBy("date", "ch", "last_page_id", "page_id").agg(
            view_count
        ),
        "views-by-device": views.groupBy("date", "mid", funnel_page).agg(view_count),
        "sessions": traffic.read_dated_sessions(spark, data_dir, period, since, until),
        "orders": orders.select(
            "create_date", "user_id", "province_id", "total_amount"
        ),
        "sku-sales": trade.sku_sales(orders, line_messages, period),
    }
    staged_summaries = together(
        spark, *[partial(staged, df, label) for label, df in summaries.items()]
    )
    views_by_page, views_by_device, sessions, orders, sales = staged_summaries

    links = traffic.count_page_transitions(views_by_page, period)
    return [
        (
            "page_views_daily",
            period.spread(traffic.count_daily_views(views_by_page, period), "dt"),
        ),
        (
            "visitors_daily",
            period.spread(traffic.count_daily_visitors(views_by_device, period), "dt"),
        ),
        ("visit_totals", traffic.compute_traffic_totals(views_by_device, period)),
        (
            "new_visit_stats",
            traffic.summarize_new_and_returning_visitors(sessions, period),
        ),
        ("channel_page_views", traffic.compute_channel_shares(views_by_page, period)),
        ("channel_bounce_rate", traffic.count_channel_bounces(sessions, period)),
        ("page_path_links", links),
        ("page_path_links", traffic.build_page_nodes(links)),
        ("action_funnel", traffic.compute_funnel_reach(views_by_device, period)),
        ("paying_user_share", trade.count_paying_users(orders, users, period)),
        ("user_totals", trade.compute_user_metrics(orders, users, period)),
        ("order_totals", trade.compute_order_metrics(orders, period)),
        (
            "orders_by_province",
            trade.count_orders_by_province(orders, provinces, period),
        ),
        ("orders_by_category", trade.compute_category_breakdown(sales, skus, num)),
        ("top_products", trade.rank_products(sales, skus, num)),
        ("top_brands", trade.rank_brands(sales, skus, num)),
    ]


def unpivot_panel(panel_name: str, df: DataFrame) -> DataFrame:
    """Unpivot a panel to the shared schema: one row per metric value, with the label columns as JSON in ``labels``."""
    labels = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" or name in _NUMERIC_LABELS
    ]
    metrics = [name for name in df.columns if name not in {"days", *labels}]
    metric_map = F.map_from_arrays(
        F.lit(metrics), F.array(*[F.col(name).cast("double") for name in metrics])
    )
    return df.select(
        F.lit(panel_name).alias("panel"),
        "days",
        F.to_json(F.struct(*labels), {"ignoreNullFields": "false"}).alias("labels"),
        F.explode(metric_map).alias("metric", "value"),
    )


def published_dashboard(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest published snapshot. In-progress and failed writes are ignored, so results are never partial."""
    snapshot_paths = files.list_dirs_with_marker(
        spark, f"{output}/dashboard", "_PUBLISHED"
    )
    if not snapshot_paths:
        raise FileNotFoundError(f"no dashboard has been published in {output}")
    return spark.read.schema(FIGURE).parquet(max(snapshot_paths))


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF,
    spans: Sequence[int] = REPORT_WINDOW_DAYS,
    num: int = CHART_BARS,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> DataFrame:
    """Compute every panel for every date range, publish them atomically as a new snapshot, and return it."""
    output = output or new_scratch_path(spark, "dashboard")
    period = Period.of(as_of, spans)
    metrics = union_by_name(
        unpivot_panel(name, df)
        for name, df in build_panels(spark, data_dir, period, num, since, until)
    )
    snapshot_path = f"{output}/dashboard/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    metrics.select(F.lit(period.as_of.isoformat()).alias("as_of"), "*").hint(
        "rebalance"
    ).write.parquet(snapshot_path)
    files.touch(spark, f"{snapshot_path}/_PUBLISHED")
    return published_dashboard(spark, output)
