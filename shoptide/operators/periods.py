"""Dashboard lookback windows: N-day ranges ending on the day before the report date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import as_date

FALLBACK_WINDOW_DAYS = 7

Days = int | Sequence[int] | None


@dataclass(frozen=True)
class Period:
    """One or more lookback windows ending on the day before ``as_of``."""

    as_of: date
    spans: tuple[int, ...]

    @classmethod
    def of(cls, as_of: date | str, days: Days) -> "Period":
        """Build a period from request parameters. Window lengths that are missing or below 1 default to 7 days."""
        requested_spans = days if isinstance(days, Sequence) else [days]
        spans = {
            span if span and span >= 1 else FALLBACK_WINDOW_DAYS
            for span in requested_spans or [None]
        }
        return cls(as_date(as_of), tuple(sorted(spans)))

    @property
    def first_day(self) -> date:
        """The first day of the longest window."""
        return self.as_of - timedelta(days=self.spans[-1])

    def holds(self, date_col: str, span: int | None = None) -> Column:
        """Check whether ``date_col`` (date or string) is in the ``span``-day window (default: the ``days`` column)."""
        return F.datediff(F.lit(self.as_of), F.col(date_col).try_cast("date")).between(
            1, span or F.col("days")
        )

    def covers(self, date_col: str) -> Column:
        """Check whether ``date_col`` is in any of the windows."""
        return self.holds(date_col, self.spans[-1])

    def per_window(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per window, with the window length in ``days``."""
        return df.withColumn("days", F.explode(F.lit(list(self.spans))))

    def spread(self, df: DataFrame, date_col: str) -> DataFrame:
        """Explode each row into the windows containing its ``date_col``. Aggregate by day first to limit fan-out."""
        return self.per_window(df).filter(self.holds(date_col))

    def windows(self, spark: SparkSession) -> DataFrame:
        """Return one row per window."""
        return self.per_window(spark.range(1, numPartitions=1)).select("days")


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a date spine with one row per ``date`` in ``[start_date, end_date)``."""
    offsets = spark.range((end_date - start_date).days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )
