"""Checkpoint state sizes, key group coverage and growth forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    inline_outer,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from keytally.checkpoints.metadata import (
    flatten_field,
    completion_order,
    non_null_elements,
    total_file_bytes,
    has_operators,
    keyed_state_bytes,
    operator_bytes,
    explode_operators,
    sum_array,
)
from keytally.functions.clock import DAY_MS
from keytally.functions.records import coalesce_zero, null_safe_sum

_OPERATOR_KEY_COLS = ("checkpoint_id", "operator_id")
_EXACT_DECIMAL_TYPE = "decimal(19, 0)"


def compute_operator_sizes(checkpoints_df: DataFrame) -> DataFrame:
    """Compute keyed, non-keyed and largest-subtask state bytes per checkpoint and operator."""
    subtask = col("subtask")
    subtasks_df = (
        explode_operators(checkpoints_df)
        .withColumn(
            "subtask", explode_outer(non_null_elements(col("operator.subtasks")))
        )
        .select(
            *_OPERATOR_KEY_COLS,
            subtask.isNotNull().alias("is_subtask"),
            keyed_state_bytes(subtask).alias("keyed"),
            total_file_bytes(subtask["operator_files"]).alias("non_keyed"),
        )
    )
    subtask_bytes = col("keyed") + col("non_keyed")
    return subtasks_df.groupBy(*_OPERATOR_KEY_COLS).agg(
        count_if("is_subtask").alias("subtasks"),
        F.sum("keyed").alias("keyed_bytes"),
        F.sum("non_keyed").alias("operator_bytes"),
        F.sum(subtask_bytes).alias("state_bytes"),
        coalesce_zero(F.max(when(col("is_subtask"), subtask_bytes))).alias(
            "largest_subtask_bytes"
        ),
    )


def check_key_groups(checkpoints_df: DataFrame) -> DataFrame:
    """Report whether each key group is covered exactly once, per checkpoint and keyed operator.

    Uses a sweep line to avoid exploding the ranges. Range boundaries split the key groups into
    intervals, and a running sum over the boundaries counts the state handles covering each one.
    """
    handle = col("handle")
    first_group = handle["first_group"].cast("bigint")
    last_group = handle["last_group"].cast("bigint")
    boundaries = array(
        struct(first_group.alias("start"), lit(1).alias("change")),
        struct((last_group + 1).alias("start"), lit(-1).alias("change")),
    )
    boundaries_df = (
        explode_operators(checkpoints_df)
        .withColumn(
            "handle",
            explode_outer(flatten_field(col("operator.subtasks"), "keyed_state")),
        )
        .select(
            *_OPERATOR_KEY_COLS,
            "operator.max_parallelism",
            handle.isNotNull().alias("is_keyed"),
            inline_outer(when(first_group <= last_group, boundaries)),
        )
    )

    operator_window = Window.partitionBy(*_OPERATOR_KEY_COLS)
    ordered_window = operator_window.orderBy("start")
    intervals_df = boundaries_df.withColumns(
        {
            "expected": greatest(
                F.max("max_parallelism").over(operator_window), lit(0)
            ),
            "holders": F.sum("change").over(ordered_window),
            "end": coalesce(lead("start").over(ordered_window), "start"),
        }
    )

    start = col("start")
    end = col("end")
    handle_count = col("holders")
    in_range_count = greatest(least(end, "expected") - greatest(start, lit(0)), lit(0))
    coverage_df = intervals_df.groupBy(*_OPERATOR_KEY_COLS).agg(
        bool_or("is_keyed").alias("is_keyed"),
        F.max("expected").cast("bigint").alias("expected_groups"),
        (
            F.max("expected") - null_safe_sum(when(handle_count >= 1, in_range_count))
        ).alias("missing_groups"),
        null_safe_sum(when(handle_count >= 2, in_range_count)).alias("doubled_groups"),
        null_safe_sum(when(handle_count >= 1, end - start - in_range_count)).alias(
            "stray_groups"
        ),
    )
    error_count = col("missing_groups") + col("doubled_groups") + col("stray_groups")
    return (
        coverage_df.filter("is_keyed")
        .drop("is_keyed")
        .withColumn("is_complete", error_count == 0)
    )


def forecast_growth(checkpoints_df: DataFrame, horizon_ms: int = DAY_MS) -> DataFrame:
    """Forecast each run's state size ``horizon_ms`` after its last checkpoint by linear regression.

    Unbounded state growth shows up as a forecast well above ``last_bytes``. Runs with fewer than
    three distinct checkpoint times are excluded.
    """
    state_bytes = sum_array(col("operators"), operator_bytes)
    x = col("completed_ms").cast(_EXACT_DECIMAL_TYPE)
    y = col("size").cast(_EXACT_DECIMAL_TYPE)
    regression_terms = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    run_stats_df = (
        checkpoints_df.filter(has_operators())
        .withColumn("size", state_bytes)
        .groupBy("run_id")
        .agg(
            count("*").alias("checkpoints"),
            F.min("completed_ms").alias("first_ms"),
            F.max("completed_ms").alias("last_ms"),
            max_by("size", completion_order()).alias("last_bytes"),
            *(F.sum(term).alias(name) for name, term in regression_terms.items()),
        )
    )

    # Squared epoch times exceed double precision, so compute the sums as exact decimals and shift
    # their origin to the last checkpoint before casting to double.
    n = col("checkpoints").cast(_EXACT_DECIMAL_TYPE)
    x0 = col("last_ms")
    y0 = col("last_bytes")
    sum_x = col("x") - n * x0
    sum_y = col("y") - n * y0
    sum_xx = col("xx") - x0 * (col("x") + sum_x)
    sum_xy = col("xy") - x0 * col("y") - y0 * sum_x
    mean_x = sum_x.cast("double") / n
    mean_y = sum_y.cast("double") / n
    slope = (sum_xy - mean_x * sum_y) / (sum_xx - mean_x * sum_x)
    forecast = y0 + mean_y + slope * (horizon_ms - mean_x)

    # The sum of (time - first) * (last - time) is positive only if some time lies between them.
    has_three_distinct_times = (col("first_ms") - x0) * sum_x > sum_xx
    return run_stats_df.filter(has_three_distinct_times).select(
        "run_id", "checkpoints", "last_bytes", forecast.alias("forecast_bytes")
    )
