"""Event-time streaming jobs for channel traffic and sessionization."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.defaults import VALID_DATE_START, VALID_DATE_END
from shoptide.functions.times import MINUTE_MS, floor_to_multiple, utc_date_string
from shoptide.operators.joins import prune_by_batch_keys, union_by_name
from shoptide.operators.logs import PAYMENT_PAGE, get_page_views
from shoptide.sinks.tables import KeyedTable, with_batch_id
from shoptide.sources.streams import stream_table
from shoptide.streaming.memory import counted_once, counted_keys_table
from shoptide.streaming.runner import Run, cached, start
from shoptide.streaming.state import with_key_state

WINDOW_MINUTES = 10
GRACE_MINUTES = 10
IDLE_MINUTES = 30
MAX_DELAY_MINUTES = 120


def channel_traffic_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of page view and visitor counts per window and channel, partitioned by day."""
    schema = "window_start_ms BIGINT, ch STRING, pv_count BIGINT, uv_count BIGINT, late_count BIGINT, dt STRING"
    path = f"{output}/channel_traffic"
    keys = ["window_start_ms", "ch"]
    return KeyedTable(
        spark, path, f"{schema}, batch BIGINT", ["dt"], keys=keys, version=["batch"]
    )


def start_channel_traffic(
    app_log: DataFrame,
    run: Run,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> StreamingQuery:
    """Count page views and distinct visitors per channel and event-time window, counting late views separately.

    State holds only the visitors of open windows. Lateness depends solely on a view's own arrival time; an on-time view
    processed after its window has closed is deduplicated against the table of counted visitors.
    """
    table = channel_traffic_table(app_log.sparkSession, run.output)
    visitor_schema = "window_start_ms BIGINT, ch STRING, mid STRING"
    visitors_table = counted_keys_table(
        app_log.sparkSession, f"{run.output}/counted_visitors", visitor_schema
    )
    measures = ["pv_count", "uv_count", "late_count"]
    window_start = floor_to_multiple(F.col("ts"), WINDOW_MINUTES * MINUTE_MS)
    close_time_ms = (
        F.col("window_start_ms") + (WINDOW_MINUTES + GRACE_MINUTES) * MINUTE_MS
    )
    is_late = (F.col("arrived_at") > F.timestamp_millis(close_time_ms)).cast("int")
    views = get_page_views(app_log, since, until).withColumns(
        {"window_start_ms": window_start, "dt": utc_date_string(F.col("ts"))}
    )
    views = views.select(
        *visitors_table.keys,
        "seq",
        (1 - is_late).alias("pv_count"),
        is_late.alias("late_count"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with counted_once(batch, visitors_table, batch_id) as new_visitors:
            counts = union_by_name(
                [
                    batch.dropna(subset="dt"),
                    new_visitors.select(*table.keys, "dt", F.lit(1).alias("uv_count")),
                ]
            )
            deltas = counts.groupBy(*table.keys, "dt").agg(
                *[F.zeroifnull(F.sum(name)).alias(name) for name in measures]
            )
            with cached(deltas):
                table.accumulate(deltas, measures, batch_id)

    views_with_state = with_key_state(
        views, ["ch", "mid"], F.when(F.col("pv_count") > 0, close_time_ms), app_log
    )
    return start(
        views_with_state,
        write_batch,
        run,
        mode="update",
        tables=[table, visitors_table],
    )


def channel_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Return the current traffic counts per window and channel."""
    return channel_traffic_table(spark, output).read().drop("dt", "batch")


def stream_channel_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time views, their distinct devices, and late views per ten-minute window and channel."""
    run = Run.once(spark, "channel-traffic")
    start_channel_traffic(
        stream_table(spark, data_dir, "app_log"), run
    ).awaitTermination()
    return channel_traffic(spark, run.output)


def idle_sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of all sessions and their latest arrival times, partitioned by the day of the last view."""
    schema = (
        "mid STRING, start_ts BIGINT, end_ts BIGINT, page_count BIGINT, paid BOOLEAN, arrived_ms BIGINT, dt STRING, "
        "deleted BOOLEAN, batch BIGINT"
    )
    path = f"{output}/idle_sessions"
    keys = ["mid", "start_ts", "dt"]
    return KeyedTable(
        spark, path, schema, ["dt"], ["end_ts"], keys=keys, version=["batch"]
    )


def _merge_sessions(
    partial_sessions: DataFrame, group_key: Column | str, *extra_aggs: Column
) -> DataFrame:
    max_aggs = [F.max(name).alias(name) for name in ("end_ts", "paid", "arrived_ms")]
    base_aggs = [
        F.min("start_ts").alias("start_ts"),
        F.sum("page_count").alias("page_count"),
    ]
    return partial_sessions.groupBy("mid", group_key).agg(
        *base_aggs, *max_aggs, *extra_aggs
    )


def _read_candidate_sessions(
    table: KeyedTable, partial_sessions: DataFrame, batch_id: int
) -> DataFrame:
    """Read stored sessions of the batch's devices that end recently enough to merge with ``partial_sessions``."""
    cutoff = F.min("start_ts") - IDLE_MINUTES * MINUTE_MS
    cutoff_ts, first_day = partial_sessions.agg(cutoff, utc_date_string(cutoff)).first()
    stored_sessions = table.scan(
        day for day in table.partitions() if first_day and day >= first_day
    )
    candidates = prune_by_batch_keys(
        stored_sessions.filter(
            (F.col("end_ts") >= cutoff_ts) & (F.col("batch") < batch_id)
        ),
        partial_sessions,
        ["mid"],
    )
    return table.best_versions(candidates).filter("NOT deleted")


def _compute_session_changes(
    partial_sessions: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return upserts for new, extended or merged sessions, and tombstones for the ``stored_sessions`` they replace."""
    device_window = Window.partitionBy("mid").orderBy("start_ts", "dt")
    gap_ms = F.col("start_ts") - F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    combined = union_by_name([partial_sessions, stored_sessions]).withColumn(
        "opens", gap_ms > IDLE_MINUTES * MINUTE_MS
    )
    previous_bounds = F.collect_list(
        F.when(F.isnotnull("dt"), F.struct("start_ts", "end_ts", "dt"))
    ).alias("former")
    numbered = combined.withColumn("session", F.count_if("opens").over(device_window))
    sessions = _merge_sessions(
        numbered,
        "session",
        previous_bounds,
        F.bool_or(F.isnull("dt")).alias("has_grown"),
    ).filter("has_grown")
    sessions = sessions.withColumn("dt", utc_date_string(F.col("end_ts")))

    def has_different_key(previous: Column) -> Column:
        return (previous["start_ts"] != F.col("start_ts")) | (
            previous["dt"] != F.col("dt")
        )

    session_bounds = F.array_prepend(
        F.filter("former", has_different_key), F.struct("start_ts", "end_ts", "dt")
    )
    exploded = sessions.select(
        "mid", "page_count", "paid", "arrived_ms", F.posexplode(session_bounds)
    )
    return exploded.select("*", "col.*", (F.col("pos") > 0).alias("deleted"))


def start_idle_sessions(
    app_log: DataFrame,
    run: Run,
    since: date = VALID_DATE_START,
    until: date = VALID_DATE_END,
) -> StreamingQuery:
    """Sessionize each device's views by inactivity gap. Sessions are upserted as they grow, so closing needs no write.

    Spark's session windows would drop an on-time view processed behind the watermark. Here such a view reopens or merges
    stored sessions; a batch without one reads only the last few hours of sessions.
    """
    table = idle_sessions_table(app_log.sparkSession, run.output)
    is_on_time = F.col("arrived_at") <= F.timestamp_millis(
        F.col("ts") + MAX_DELAY_MINUTES * MINUTE_MS
    )
    session_columns = {
        "start_ts": F.col("ts"),
        "end_ts": F.col("ts"),
        "page_count": F.lit(1),
        "paid": F.col("page_id").eqNullSafe(PAYMENT_PAGE),
        "arrived_ms": F.unix_millis("arrived_at"),
    }
    views = (
        get_page_views(app_log, since, until)
        .filter(is_on_time)
        .withColumns(session_columns)
        .select("mid", *session_columns)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A bucket as long as the idle timeout cannot contain a session gap, so even hot devices pre-aggregate before the shuffle.
        with cached(
            _merge_sessions(
                batch,
                floor_to_multiple(F.col("start_ts"), IDLE_MINUTES * MINUTE_MS).alias(
                    "stretch"
                ),
            )
        ) as partial_sessions:
            table.append(
                with_batch_id(
                    _compute_session_changes(
                        partial_sessions,
                        _read_candidate_sessions(table, partial_sessions, batch_id),
                    ),
                    batch_id,
                )
            )

    return start(views, write_batch, run, tables=[table])


def all_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return all stored sessions, including open ones."""
    return idle_sessions_table(spark, output).read().drop("arrived_ms", "dt", "batch")


def closed_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored sessions that cannot be extended by any view arriving after the latest arrival so far."""
    table = idle_sessions_table(spark, output)
    close_time_ms = F.col("end_ts") + (IDLE_MINUTES + MAX_DELAY_MINUTES) * MINUTE_MS
    closed = table.read().filter(
        close_time_ms < table.scan().agg(F.max("arrived_ms")).scalar()
    )
    return closed.drop("arrived_ms", "dt", "batch")


def stream_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize views that arrived within two hours of their event time, using a 30-minute idle timeout."""
    run = Run.once(spark, "idle-sessions")
    start_idle_sessions(
        stream_table(spark, data_dir, "app_log"), run
    ).awaitTermination()
    return all_sessions(spark, run.output)
