"""Command-line interface. Each command's options and help come from its function's signature and docstring."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from shoptide import files
from shoptide.functions.times import as_date
from shoptide.models import buyers, forecast, recommendations
from shoptide.operators.periods import FALLBACK_WINDOW_DAYS, Days
from shoptide.plans import (
    active_devices,
    baskets,
    dashboard,
    dimensions,
    estimates,
    feed_health,
    item_answers,
    item_requests,
    item_search,
    order_health,
    order_tables,
    sales,
    trade_panels,
    traffic_panels,
    visits,
)
from shoptide.session import build_session
from shoptide.sources.snapshots import Snapshots
from shoptide.streaming import (
    daily_active,
    live_sales,
    logs,
    order_wide,
    payments,
    router,
    status_sales,
    traffic,
)
from shoptide.streaming.jobs import Jobs
from shoptide.streaming.runner import Run
from shoptide.workspace import scratch_space

_BATCH_MODULES = (
    active_devices,
    baskets,
    buyers,
    dashboard,
    dimensions,
    estimates,
    feed_health,
    forecast,
    item_answers,
    item_requests,
    item_search,
    order_health,
    order_tables,
    recommendations,
    sales,
    trade_panels,
    traffic_panels,
    visits,
)

# Queries over stored tables that return small result sets.
QUERY_FUNCTIONS = (
    active_devices.active_total,
    active_devices.active_by_hour,
    active_devices.live_answer,
    item_answers.stats_by_item,
    item_answers.age_bands_by_item,
    item_answers.detail_by_item,
    dimensions.dimension_row,
    estimates.estimated_visitors,
    dashboard.published_dashboard,
    router.rejection_counts,
)

# Readers that export full result sets from stored tables.
EXPORT_FUNCTIONS = (
    daily_active.daily_active_rows,
    daily_active.hourly_curve,
    daily_active.new_devices,
    daily_active.visits_with_origin,
    item_search.indexed_hits,
    item_search.term_statistics,
    live_sales.numbered_orders,
    live_sales.province_sales,
    live_sales.trending_skus,
    logs.decoded_log,
    logs.distinct_log,
    order_wide.leftovers,
    order_wide.wide_lines,
    payments.matched_payments,
    payments.unpaid_orders,
    router.published_messages,
    router.routed_rows,
    router.routed_since_takeover,
    status_sales.sales_by_status,
    traffic.all_sessions,
    traffic.channel_traffic,
    traffic.closed_sessions,
)


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# argparse settings by parameter type. Unlisted types are parsed as strings.
_ARGUMENT_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": as_date},
    date | None: {"type": as_date},
    date | str: {"type": as_date},
    datetime: {"type": _utc_time},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Days: {
        "type": int,
        "nargs": "+",
        "default": None,
        "help": f"default: {FALLBACK_WINDOW_DAYS}",
    },
}
_KEY_VALUE_ARGUMENT_KWARGS = {
    "type": _setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def _get_public_functions(obj: object) -> list[Callable]:
    return [
        function
        for name, function in inspect.getmembers(obj, inspect.isfunction)
        if not name.startswith("_")
    ]


def list_batch_jobs() -> list[Callable]:
    """List the jobs, reports and models whose only required parameters are ``spark`` and ``data_dir``."""

    def get_required_params(function: Callable) -> list[str]:
        return [
            name
            for name, param in inspect.signature(function).parameters.items()
            if param.default is param.empty
        ]

    functions = [
        function
        for module in _BATCH_MODULES
        for function in _get_public_functions(module)
    ]
    return [
        function
        for function in functions
        if get_required_params(function) == ["spark", "data_dir"]
    ]


def _register_function(
    parser: ArgumentParser, function: Callable, supplied: int = 1
) -> None:
    """Bind ``function`` to ``parser``, adding an option for each parameter after the first ``supplied`` ones."""
    parameters = list(inspect.signature(function).parameters.values())[supplied:]
    for parameter in parameters:
        optional_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        base_kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else optional_kwargs
        )
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option,
            **(base_kwargs | _ARGUMENT_KWARGS_BY_TYPE.get(parameter.annotation, {})),
        )
    parser.set_defaults(
        function=function, parameters=[parameter.name for parameter in parameters]
    )


def _add_command_group(
    group: ArgumentParser, functions: Iterable[Callable], *parents: ArgumentParser
) -> None:
    subparsers = group.add_subparsers(required=True, metavar="NAME")
    for function in functions:
        doc = inspect.getdoc(function)
        command = subparsers.add_parser(
            function.__name__,
            help=doc.splitlines()[0],
            description=doc,
            parents=parents,
        )
        _register_function(command, function)


def _stream(spark: SparkSession, options: Namespace, arguments: dict) -> None:
    run = Run(options.output, options.progress, options.interval, options.drain)
    launcher = Jobs(
        spark, run, dict(options.stream_option), dict(options.database_option)
    )
    options.function(launcher, **arguments).awaitTermination()


def _bootstrap(spark: SparkSession, options: Namespace, arguments: dict) -> None:
    options.function(
        spark, Snapshots(options.snapshots, dict(options.database_option)), **arguments
    )


def _batch(spark: SparkSession, options: Namespace, arguments: dict) -> None:
    with scratch_space(spark):
        result_df = options.function(spark, **arguments)
        if options.save:
            result_df.write.parquet(options.save)
        else:
            result_df.show(options.show, truncate=False)


def _require_output(spark: SparkSession, options: Namespace) -> None:
    if not files.exists(spark, options.output):
        raise FileNotFoundError(f"no job has written to {options.output}")


def _export(spark: SparkSession, options: Namespace, arguments: dict) -> None:
    _require_output(spark, options)
    _batch(spark, options, arguments)


def _answer(spark: SparkSession, options: Namespace, arguments: dict) -> None:
    _require_output(spark, options)
    for row in options.function(spark, **arguments).toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), ensure_ascii=False))


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    database_parser = ArgumentParser(add_help=False)
    database_parser.add_argument(
        "--database-option",
        help="an option for a jdbc: source of snapshots",
        **_KEY_VALUE_ARGUMENT_KWARGS,
    )

    stream_parser = ArgumentParser(add_help=False, parents=[database_parser])
    stream_parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    stream_parser.add_argument(
        "--progress", required=True, help="the folder for the job's checkpoint"
    )
    stream_parser.add_argument(
        "--interval",
        default=Run.interval,
        help="the time between batches; default: %(default)s",
    )
    stream_parser.add_argument(
        "--drain", action="store_true", help="stop after catching up"
    )
    stream_parser.add_argument(
        "--stream-option",
        help="an option for the stream readers",
        **_KEY_VALUE_ARGUMENT_KWARGS,
    )

    result_parser = ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--save", metavar="NEW_FOLDER", help="write the whole result as Parquet"
    )
    result_parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="otherwise print so many of its rows",
    )

    parser = ArgumentParser(
        prog="shoptide",
        description="Real-time and batch analytics for an online shop.",
        epilog="@FILE stands for the arguments in a file, one per line. That keeps passwords off the command line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=text, description=text, parents=parents
        )
        command.set_defaults(handler=handler)
        return command

    _add_command_group(
        add_command("stream", _stream, "Run a streaming job."),
        _get_public_functions(Jobs),
        stream_parser,
    )
    _add_command_group(
        add_command(
            "batch", _batch, "Run a job, report or model over a folder of tables."
        ),
        list_batch_jobs(),
        result_parser,
    )
    _add_command_group(
        add_command(
            "answer", _answer, "Answer a question from stored tables, as lines of JSON."
        ),
        QUERY_FUNCTIONS,
    )
    _add_command_group(
        add_command("export", _export, "Read the current rows that a job has stored."),
        EXPORT_FUNCTIONS,
        result_parser,
    )
    bootstrap_parser = add_command(
        "bootstrap",
        _bootstrap,
        "Publish dimension snapshots to the change feed.",
        database_parser,
    )
    bootstrap_parser.add_argument(
        "--snapshots", required=True, help="a folder of tables or a jdbc: address"
    )
    _register_function(bootstrap_parser, dimensions.publish_snapshots, supplied=2)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.handler(
            spark,
            options,
            {name: getattr(options, name) for name in options.parameters},
        )
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
