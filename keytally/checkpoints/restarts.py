"""Restart cost and failure burst metrics for tuning job settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
)

from keytally.checkpoints.metadata import has_operators
from keytally.functions.clock import HOUR_MS
from keytally.operators.running import add_running_aggregates, sum_so_far


def compute_restore_costs(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute downtime and reprocessing cost for each run restored from a known checkpoint.

    ``downtime_ms`` is the gap between the source run's end and the restored run's start.
    ``redone_ms`` is how long the source run continued after the checkpoint; a shorter checkpoint
    interval would reduce it. Both are null if the source run's end time is unknown.
    ``newer_checkpoints`` counts its later readable checkpoints, so nonzero indicates a rollback.
    """
    is_readable = has_operators().cast("int")
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    desc_sort_keys = {
        f"_{name}": bitwise_not(name) for name in ("completed_ms", "checkpoint_id")
    }
    running_counts = add_running_aggregates(
        checkpoints.withColumns({**desc_sort_keys, "readable": is_readable}).drop(
            "operators"
        ),
        tuple(desc_sort_keys),
        {"readable_from_here": sum_so_far(col("readable"))},
        by=("run_id",),
    )
    source_checkpoints = running_counts.join(
        runs.select("run_id", "ended_ms"), "run_id", "left"
    ).select(
        col("checkpoint_id").alias("restored_from"),
        col("run_id").alias("source_run_id"),
        col("ended_ms").alias("source_ended_ms"),
        (col("ended_ms") - col("completed_ms")).alias("redone_ms"),
        (col("readable_from_here") - col("readable")).alias("newer_checkpoints"),
    )
    downtime_ms = (col("started_ms") - col("source_ended_ms")).alias("downtime_ms")
    return runs.join(source_checkpoints, "restored_from").select(
        "run_id",
        "job_name",
        "source_run_id",
        downtime_ms,
        "redone_ms",
        "newer_checkpoints",
    )


def compute_failure_bursts(
    stops: DataFrame, runs: DataFrame, interval_ms: int = HOUR_MS
) -> DataFrame:
    """Count each job's failures (``stops``) and their peak in a sliding ``interval_ms`` window.

    Only named jobs with failures are included. A failure-rate policy with that interval needs
    ``max_failures`` of at least ``most_stops`` to tolerate them all. ``burst_ended_ms`` is when
    the peak was first reached. Duplicate stop events are counted once.
    """
    stopped_ms = col("stopped_ms")
    is_stop = col("change") > 0
    window_entry = struct(stopped_ms.alias("at_ms"), lit(1).alias("change"))
    window_exit = struct(
        (stopped_ms + interval_ms + 1).alias("at_ms"), lit(-1).alias("change")
    )
    failures = (
        stops.filter("reason = 'failed'")
        .select("stop_id", "run_id", stopped_ms)
        .distinct()
    )
    count_deltas = failures.join(runs.filter("job_name IS NOT NULL"), "run_id").select(
        "job_name", "stop_id", inline(array(window_entry, window_exit))
    )
    window_counts = add_running_aggregates(
        count_deltas,
        ("at_ms", "change", "stop_id"),
        {"recent_stops": sum_so_far(col("change"))},
        by=("job_name",),
    )
    earliest_peak_key = struct("recent_stops", -col("at_ms"))
    return window_counts.groupBy("job_name").agg(
        count_if(is_stop).alias("stops"),
        F.max("recent_stops").alias("most_stops"),
        max_by("at_ms", earliest_peak_key).alias("burst_ended_ms"),
    )
