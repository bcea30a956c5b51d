"""Every job whose result is stated in SQL gives that result."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

import pytest

from shoptide import plans, streaming
from shoptide.cli import list_batch_jobs
from shoptide.sources.schemas import TABLE_SCHEMAS
from tests.support import append_to_tables, assert_matches_sql, physical_plan, splitting


def discover_jobs_with_sql() -> Iterator[tuple[Callable, str]]:
    """Each job ``f`` of a module ``x`` for which ``x_sql`` has a statement ``F``, with that statement."""
    for package in (plans, streaming):
        names = [
            module.name
            for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        ]
        for name in (name for name in names if f"{name}_sql" in names):
            for job_name, job in inspect.getmembers(
                import_module(name), inspect.isfunction
            ):
                sql = getattr(import_module(f"{name}_sql"), job_name.upper(), None)
                if sql and "data_dir" in inspect.signature(job).parameters:
                    yield job, sql


JOBS_WITH_SQL = {job.__name__: (job, sql) for job, sql in discover_jobs_with_sql()}
ORDERED_BY_KEY = [
    "changes_to_order_wide_job",
    "order_channel_attribution",
    "order_match_window_loss",
    "session_funnel",
    "session_paths",
    "stream_first_orders",
    "user_dimension_history",
    "visit_sessions",
]


def assert_job_matches_sql(spark, data_dir: str, name: str) -> None:
    job, sql = JOBS_WITH_SQL[name]
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, sql)
    assert "CartesianProduct" not in physical_plan(
        result
    ) and "NestedLoopJoin" not in physical_plan(result)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_awkward_rows(spark, awkward_dir, with_siblings, name):
    with_siblings(
        lambda name: assert_job_matches_sql(spark.newSession(), awkward_dir, name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_extreme_rows(spark, extreme_dir, with_siblings, name):
    with_siblings(
        lambda name: assert_job_matches_sql(spark.newSession(), extreme_dir, name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_the_sample_tables(spark, sample_dir, with_siblings, name):
    with_siblings(
        lambda name: assert_job_matches_sql(spark.newSession(), sample_dir, name)
    )


@pytest.mark.parametrize("name", ORDERED_BY_KEY)
def test_with_hot_keys_cut_into_slices(spark, awkward_dir, with_siblings, name):
    with_siblings(
        lambda name: assert_job_matches_sql(splitting(spark), awkward_dir, name)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in TABLE_SCHEMAS}
    )


@pytest.mark.parametrize("job", list_batch_jobs(), ids=lambda job: job.__name__)
def test_on_empty_tables(spark, empty_dir, with_siblings, job):
    def check_empty(job) -> None:
        if job.__name__ in JOBS_WITH_SQL:
            assert_job_matches_sql(spark, empty_dir, job.__name__)
        else:
            has_fixed_rows = job.__name__ in (
                "dashboard_refresh_job",
                "hourly_dau_forecast",
            )
            assert bool(job(spark, empty_dir).collect()) == has_fixed_rows

    with_siblings(check_empty)
