"""DuckDB SQL fragments shared across queries."""

ARRIVAL_ORDER_WINDOW = "ORDER BY arrival_ms, seq ROWS UNBOUNDED PRECEDING"
RUNNING_SUM = (
    f"sum(coalesce(value, 0)) OVER (PARTITION BY key {ARRIVAL_ORDER_WINDOW})::BIGINT"
)
VALUE_SUM = "sum(coalesce(value, 0))::BIGINT"

ARRIVAL_DAY = "epoch_ms(arrival_ms)::DATE"
ARRIVAL_TIMESTAMP_TEXT = "regexp_replace(strftime(epoch_ms(arrival_ms), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '')"

KEY_TEXT = "coalesce(key, 'null')"
VALUE_TEXT = "coalesce(value::VARCHAR, 'null')"


def floor_to(timestamp_ms: str, interval_ms: int | str) -> str:
    """Return SQL that floors ``timestamp_ms`` to a multiple of ``interval_ms``, even if negative."""
    return f"({timestamp_ms} - (({timestamp_ms}) % {interval_ms} + {interval_ms}) % {interval_ms})"


def window_end(timestamp_ms: str, interval_ms: int | str) -> str:
    """Return SQL for the end of the ``interval_ms`` tumbling window containing ``timestamp_ms``."""
    return f"({floor_to(timestamp_ms, interval_ms)} + {interval_ms})"


def is_bad(divisor: int) -> str:
    """Return a SQL predicate matching values that are null or a multiple of ``divisor``."""
    return f"(value IS NULL OR value % {divisor} = 0)"
