"""Sessionization: order each device's page views by ``ts`` and ``seq``, and start a session at every entry page.

A device id shared by many visitors can be a hot key, in which case its views are split into slices. A *segment*
(the ``piece`` column) is the part of a session within one slice; for non-hot devices it is the whole session.
Each report defines a partial aggregation per segment, and merge expressions that combine a session's partial
results in ``slice`` order into one row with the same schema.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptide.functions.labels import FUNNEL_STEPS, funnel_step_number
from shoptide.operators.logs import PAYMENT_PAGE
from shoptide.operators.scans import earliest, previous_non_null, scan, split_hot_keys

VIEW_ORDER = ("ts", "seq")
# Device ids share a common prefix, so a leading hash column speeds up the sort.
_SLICE_KEYS = ("mid_hash", "mid", "slice")
_PIECE_KEYS = (*_SLICE_KEYS, "piece")


def _cumulative_view_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*VIEW_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _flag_entry_views(views: DataFrame, *columns: Column | str) -> DataFrame:
    return views.select(
        "mid", *VIEW_ORDER, F.col("last_page_id").isNull().alias("is_entry"), *columns
    )


def _aggregate_sessions(
    flagged_views: DataFrame,
    aggregate_segments: Callable[[DataFrame], DataFrame],
    merge_aggs: Sequence[Column],
) -> DataFrame:
    """Return one row per session with ``mid`` and its aggregates.

    ``aggregate_segments`` aggregates each segment's views, whose order is given by ``place``.
    ``merge_aggs`` combines the results for sessions that span slices.
    """

    def compute_partials(sliced_views: DataFrame) -> DataFrame:
        slice_window = _cumulative_view_window(*_SLICE_KEYS)
        position_cols = {
            "piece": F.count_if("is_entry").over(slice_window),
            "place": F.row_number().over(slice_window),
        }
        return aggregate_segments(
            sliced_views.withColumn("mid_hash", F.xxhash64("mid")).withColumns(
                position_cols
            )
        )

    regular_views, hot_views = split_hot_keys(flagged_views, ["mid"], VIEW_ORDER)
    regular_sessions = compute_partials(
        regular_views.withColumn("slice", F.lit(0))
    ).drop("mid_hash", "slice", "piece")
    if hot_views is None:
        return regular_sessions
    # Only a slice's last segment and segment 0 (before its first entry) can belong to a session that spans slices.
    # These share one window partition per device (null ``lane``); all other segments stay partitioned by slice.
    segment = F.col("piece")
    is_interior = (segment > 0) & (
        segment < F.max(segment).over(Window.partitionBy(*_SLICE_KEYS))
    )
    hot_segments = compute_partials(hot_views).withColumn(
        "lane", F.when(is_interior, F.col("slice"))
    )
    merge_window = (
        Window.partitionBy("mid", "lane")
        .orderBy("slice", segment)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    by_session = hot_segments.withColumn(
        "session", F.count_if(segment > 0).over(merge_window)
    ).groupBy("mid", "lane", "session")
    return regular_sessions.unionByName(
        by_session.agg(*merge_aggs).drop("lane", "session")
    )


def _session_metric_aggs(order_col: Column) -> list[Column]:
    """Return aggregates that combine a session's views or segments, ordered by ``order_col``."""
    return [
        F.min_by("first_seq", order_col).alias("first_seq"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("page_count").alias("page_count"),
        F.zeroifnull(F.sum("duration_ms")).alias("duration_ms"),
        F.min_by("entry_page", order_col).alias("entry_page"),
        F.max_by("exit_page", order_col).alias("exit_page"),
        F.min_by("ch", order_col).alias("ch"),
        F.min_by("uid", F.when(F.col("uid").isNotNull(), order_col)).alias("uid"),
    ]


def sessions(views: DataFrame) -> DataFrame:
    """Return one row per session with its length, entry and exit pages, channel and first non-null user id."""
    view_metrics = {
        "first_seq": F.col("seq"),
        "start_ts": F.col("ts"),
        "end_ts": F.col("ts"),
        "page_count": F.lit(1),
        "duration_ms": F.col("during_time"),
        "entry_page": F.col("page_id"),
        "exit_page": F.col("page_id"),
    }

    def aggregate_segments(segmented_views: DataFrame) -> DataFrame:
        return (
            segmented_views.withColumns(view_metrics)
            .groupBy(*_PIECE_KEYS)
            .agg(*_session_metric_aggs(F.col("place")))
        )

    return _aggregate_sessions(
        _flag_entry_views(views, "page_id", "during_time", "ch", "uid"),
        aggregate_segments,
        _session_metric_aggs(F.col("slice")),
    )


def _concat_in_order(column: str) -> Column:
    """Return an aggregate that concatenates the arrays in ``column`` across a session's segments in slice order."""
    return F.flatten(F.sort_array(F.collect_list(F.struct("slice", column)))[column])


def get_session_first_pages(views: DataFrame, depth: int) -> DataFrame:
    """Return each session's ``mid``, first ``depth`` ``pages`` (``?`` for a null id), and whether it ever ``paid``."""

    def aggregate_segments(segmented_views: DataFrame) -> DataFrame:
        numbered = segmented_views.withColumn(
            "number", F.row_number().over(_cumulative_view_window(*_PIECE_KEYS))
        )
        pages = [
            F.max(F.when(F.col("number") == index + 1, F.col("page")))
            for index in range(depth)
        ]
        paid = F.bool_or(F.col("page") == PAYMENT_PAGE)
        return numbered.groupBy(*_PIECE_KEYS).agg(
            F.array_compact(F.array(*pages)).alias("pages"), paid.alias("paid")
        )

    merge_aggs = [
        F.slice(_concat_in_order("pages"), 1, depth).alias("pages"),
        F.bool_or("paid").alias("paid"),
    ]
    return _aggregate_sessions(
        _flag_entry_views(views, F.coalesce("page_id", F.lit("?")).alias("page")),
        aggregate_segments,
        merge_aggs,
    )


def compute_funnel_depths(views: DataFrame) -> DataFrame:
    """Return each session's ``ch`` and ``depth``, the number of funnel steps it completes in order.

    Segments are aggregated independently, so their starting depth is unknown. For each step, a segment records
    the minimum starting depth from which its views reach that step. The segments are then folded in order.
    """
    steps = range(1, len(FUNNEL_STEPS) + 1)

    def aggregate_segments(segmented_views: DataFrame) -> DataFrame:
        required_depth = F.lit(0)
        for step in steps:
            min_required_depth = F.min(
                F.when(F.col("step") == step, required_depth)
            ).over(_cumulative_view_window(*_PIECE_KEYS))
            segmented_views = segmented_views.withColumn(
                f"needs_{step}", min_required_depth
            )
            required_depth = F.coalesce(f"needs_{step}", F.lit(step))
        required_depths = F.array(F.array(*[F.min(f"needs_{step}") for step in steps]))
        return segmented_views.groupBy(*_PIECE_KEYS).agg(
            F.min_by("ch", "place").alias("ch"), required_depths.alias("needs")
        )

    def advance_depth(depth: Column, required_depths: Column) -> Column:
        return F.greatest(
            depth, *[F.when(required_depths[step - 1] <= depth, step) for step in steps]
        )

    merge_aggs = [
        F.min_by("ch", "slice").alias("ch"),
        _concat_in_order("needs").alias("needs"),
    ]
    session_funnels = _aggregate_sessions(
        _flag_entry_views(
            views, "ch", funnel_step_number(F.col("page_id")).alias("step")
        ),
        aggregate_segments,
        merge_aggs,
    )
    return session_funnels.select(
        "ch", F.aggregate("needs", F.lit(0), advance_depth).alias("depth")
    )


def page_steps(views: DataFrame) -> DataFrame:
    """Return each view's non-null ``page_id`` with its session's ``ch`` and previous non-null page (``from_page``), if any."""
    is_entry = F.col("is_entry")
    page = F.col("page_id")
    # Wrap values in structs so the scan doesn't skip a null channel or an entry view with a null page id.
    channel_struct = F.struct("ch")
    page_struct = F.when(is_entry | page.isNotNull(), F.struct(page))
    scanned = scan(
        _flag_entry_views(views, "ch", "page_id"),
        ["mid"],
        VIEW_ORDER,
        last_entry=previous_non_null(F.when(is_entry, channel_struct)),
        first_view=earliest(channel_struct),
        last_stop=previous_non_null(page_struct),
    )
    session_channel = F.coalesce(
        F.when(is_entry, channel_struct), "last_entry", "first_view", channel_struct
    )
    from_page = F.when(~is_entry, F.col("last_stop.page_id"))
    return scanned.filter(page.isNotNull()).select(
        session_channel["ch"].alias("ch"), from_page.alias("from_page"), page
    )
