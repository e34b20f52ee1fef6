"""Idempotent batch jobs that restate published totals when late records arrive."""

from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    row_number,
    unix_date,
    when,
)

from keytally.functions.clock import (
    DAY_MS,
    HOURLY_CUMULATIVE_WINDOW,
    WATERMARK_LAG_MS,
    MIN_TIMESTAMP_MS,
    CumulativeWindow,
    arrival_day,
    utc_date,
)
from keytally.functions.records import has_event_time, null_safe_sum
from keytally.jobs.windows import get_period_totals_table
from keytally.operators.joins import join_on_keys
from keytally.operators.windows import (
    cumulative_totals,
    arrived_after_step_closed,
    restate_totals,
    step_sums,
)
from keytally.sinks.append import read_appended
from keytally.sinks.upsert import UpsertTable
from keytally.sources.tables import empty_table
from keytally.storage import list_child_names, materialize, temporary_folder

_DAILY_KEY_COLS = ("key", "event_day")
_UPSERT_SCHEMA = "key STRING, event_day DATE, added BIGINT, total BIGINT, action STRING"
_LOG_SCHEMA = f"{_UPSERT_SCHEMA}, version INT"
_EPOCH = date(1970, 1, 1)

# Maximum number of event days to list in an IN filter, which lets the scan skip all other days.
_MAX_LISTED_DAYS = 1_000


def publish_on_time_totals(
    records: DataFrame,
    output: str,
    *,
    cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW,
    lag_ms: int = WATERMARK_LAG_MS,
) -> None:
    """Reproduce the streaming job's ``totals`` and ``late`` tables from stored records."""
    is_late = arrived_after_step_closed(cycle, lag_ms)
    cumulative_totals(records.filter(~is_late), cycle).write.parquet(f"{output}/totals")
    records.filter(is_late).write.parquet(f"{output}/late")


def merge_late_records(
    spark: SparkSession,
    published: str,
    output: str,
    *,
    cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW,
) -> DataFrame:
    """Merge the ``late`` and ``totals`` tables found in the ``published`` directory.

    Returns the period totals table in ``output``, which is initialized from the published rows.
    Each merge recomputes only the (key, period) pairs with late records or newly published steps,
    and upserts only new or changed rows.
    """
    totals, late = (
        read_appended(spark, f"{published}/{name}") for name in ("totals", "late")
    )
    table = get_period_totals_table(spark, output)
    affected_steps = step_sums(late, cycle).drop("step_sum")
    if table.versions():
        # Steps are published in order, so any step after the last merged one is new.
        merged = table.change_log().filter("published_total IS NOT NULL")
        last_end_ms = coalesce(F.max("window_end_ms"), lit(MIN_TIMESTAMP_MS))
        is_new = col("window_end_ms") > merged.agg(last_end_ms).first()[0]
        affected_steps = affected_steps.union(
            totals.filter(is_new).select(*affected_steps.columns)
        )
    else:
        initial_cols = {"action": lit("kept"), "published_total": col("total")}
        table.upsert(totals.withColumns(initial_cols), version=0)

    period = cycle.period_of_step(col("window_end_ms")).alias("period_ms")
    periods = affected_steps.select("key", period).distinct()

    def filter_affected(df: DataFrame) -> DataFrame:
        matched = join_on_keys(
            df.select("*", period), periods, periods.columns, "left_semi"
        )
        return matched.drop("period_ms")

    restated = restate_totals(filter_affected(totals), late, cycle)
    changes = join_on_keys(
        restated, table.read(only=filter_affected), restated.columns, "left_anti"
    )
    table.upsert(changes, version=table.versions()[-1] + 1)
    return table.read()


def get_daily_totals_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of totals per key and event day. Each version is a completed load."""
    return UpsertTable(spark, f"{output}/daily_totals", _DAILY_KEY_COLS)


def filter_pending_records(
    records: DataFrame, loaded_days: Sequence[int], last_day: date
) -> DataFrame:
    """Return records that arrived by ``last_day``, excluding ``loaded_days`` (days since the epoch).

    Filters on ``arrival_ms`` ranges so that the scan skips the files of days already loaded.
    """
    arrival_ms = col("arrival_ms")
    is_pending = arrival_ms < ((last_day - _EPOCH).days + 1) * DAY_MS
    for _, consecutive_days in groupby(
        enumerate(sorted(loaded_days)), lambda pair: pair[1] - pair[0]
    ):
        days = [day for _, day in consecutive_days]
        is_pending &= (arrival_ms < days[0] * DAY_MS) | (
            arrival_ms >= (days[-1] + 1) * DAY_MS
        )
    return records.filter(is_pending & has_event_time())


def load_daily_totals(records: DataFrame, output: str, *, last_day: date) -> None:
    """Incrementally load each pending arrival day through ``last_day``, in date order.

    Each day is loaded only once, so ``last_day`` must be a complete day; later records are left for
    a future run. Each load upserts into the daily totals table, restating days with late records.
    """
    spark = records.sparkSession
    table = get_daily_totals_table(spark, output)
    # A load's table version is its arrival day, in days since the epoch.
    loaded_days = table.versions()
    version = unix_date(arrival_day())
    sums = (
        filter_pending_records(records, loaded_days, last_day)
        .groupBy(
            version.alias("version"), "key", utc_date(col("ts_ms")).alias("event_day")
        )
        .agg(null_safe_sum().alias("added"))
    )

    # Compute all pending days together, then publish each day's partition as a separate load.
    with temporary_folder(spark, "daily-sums") as temp_dir:
        upserts = _compute_upserts(
            table, materialize(sums, f"{temp_dir}/sums") if loaded_days else sums
        )
        upserts.write.partitionBy("version").parquet(f"{temp_dir}/upserts")
        partition_names = list_child_names(spark, f"{temp_dir}/upserts")
        pending_days = sorted(int(name.partition("=")[2]) for name in partition_names)
        if loaded_days and pending_days and pending_days[0] < loaded_days[-1]:
            raise ValueError(
                "there are records for a day before the last one that was loaded"
            )
        for day in pending_days:
            rows = spark.read.schema(_UPSERT_SCHEMA).parquet(
                f"{temp_dir}/upserts/version={day}"
            )
            table.upsert(rows.sortWithinPartitions("event_day"), version=day)


def read_daily_upserts(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily totals change log: every upserted row with its ``load_day``."""
    table = get_daily_totals_table(spark, output)
    change_log = (
        table.change_log() if table.versions() else empty_table(spark, _LOG_SCHEMA)
    )
    load_day = date_from_unix_date("version").alias("load_day")
    return change_log.select(load_day, *_DAILY_KEY_COLS, "added", "total", "action")


def _compute_upserts(table: UpsertTable, sums: DataFrame) -> DataFrame:
    """Add the resulting ``total`` and the upsert ``action`` to each row of ``sums``."""

    def filter_affected(df: DataFrame) -> DataFrame:
        days = [
            day
            for (day,) in sums.select("event_day").distinct().head(_MAX_LISTED_DAYS + 1)
        ]
        if len(days) <= _MAX_LISTED_DAYS:
            df = df.filter(col("event_day").isin(days) | col("event_day").isNull())
        return join_on_keys(
            df, sums.select(*_DAILY_KEY_COLS), _DAILY_KEY_COLS, "left_semi"
        )

    increments = sums
    if table.versions():
        existing = table.read(only=filter_affected).select(
            *_DAILY_KEY_COLS, col("total").alias("added")
        )
        increments = sums.unionByName(existing, allowMissingColumns=True)
    version_window = Window.partitionBy(*_DAILY_KEY_COLS).orderBy("version")
    action = when(row_number().over(version_window) == 1, "inserted").otherwise(
        "updated"
    )
    totals = increments.withColumns(
        {"total": F.sum("added").over(version_window), "action": action}
    )
    return totals.filter("version IS NOT NULL")
