"""Examples of user-defined code: a record mapping function and a keyed process."""

from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keytally.functions.text import BAD_DATA_UNSPACED_TEMPLATE, NULL_TEXT
from keytally.jobs.timers import run_keyed_process
from keytally.operators.mapping import map_records
from keytally.operators.process import Fields, KeyContext, KeyedProcess, process_by_key
from keytally.operators.timers import DELAY_MS
from keytally.plans import sql
from keytally.plans.replay import replaying
from keytally.sources.tables import TICKS

_EPOCH = datetime(1970, 1, 1)


def check_and_stamp(record: Mapping[str, Any]) -> Fields:
    """Validate a record and return its key, value and formatted arrival timestamp.

    Raises ``ValueError`` if the value is null or a multiple of 10.
    """
    value = record["value"]
    if value is None or value % 10 == 0:
        raise ValueError(
            BAD_DATA_UNSPACED_TEMPLATE % (NULL_TEXT if value is None else value)
        )
    arrival_time = _EPOCH + timedelta(milliseconds=record["arrival_ms"])
    seconds, fraction = arrival_time.isoformat(" ", "milliseconds").split(".")
    timestamp_text = f"{seconds}.{fraction.rstrip('0') or '0'}"
    return {"key": record["key"], "value": value, "stamped": timestamp_text}


MAPPED_RECORDS_SQL = f"""
    SELECT seq, key, value, {sql.ARRIVAL_TIMESTAMP_TEXT} AS stamped, NULL::VARCHAR AS error
    FROM ticks WHERE NOT {sql.is_bad(10)}
    UNION ALL
    SELECT seq, NULL, NULL, NULL, concat('Bad data [', {sql.VALUE_TEXT}, ']...')
    FROM ticks WHERE {sql.is_bad(10)}
"""


def user_record_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``check_and_stamp`` to each record and return its result or the error it raised."""
    ticks_df = TICKS.read(spark, data_dir).drop("ts_ms")
    return map_records(
        ticks_df, check_and_stamp, "key STRING, value INT, stamped STRING"
    )


class FlushAfterDelay(KeyedProcess):
    """Aggregates from a key's first record, then flushes and clears state ``delay_ms`` later."""

    state_schema = "records BIGINT, total BIGINT"
    output_schema = (
        "key STRING, kind STRING, at_ms BIGINT, records BIGINT, total BIGINT"
    )

    def __init__(self, delay_ms: int = DELAY_MS) -> None:
        self.delay_ms = delay_ms

    def combine(self) -> dict[str, Column]:
        return {"records": lit(1), "value": col("value")}

    def on_record(
        self, record: Mapping[str, Any], context: KeyContext
    ) -> Iterator[Fields]:
        if context.state is None:
            context.state = {"records": 0, "total": 0}
            context.set_timer(context.clock_ms + self.delay_ms)
            yield self._report("open", context)
        context.state["records"] += record["records"]
        context.state["total"] += record["value"]

    def absorb(self, batch: pa.RecordBatch, context: KeyContext) -> bool:
        if context.state is None:
            return False
        context.state["records"] += pc.sum(batch["records"]).as_py()
        context.state["total"] += pc.sum(batch["value"]).as_py()
        return True

    def on_timer(self, context: KeyContext) -> Iterator[Fields]:
        yield self._report("flush", context)
        context.state = None

    @staticmethod
    def _report(kind: str, context: KeyContext) -> Fields:
        return {
            "key": context.key,
            "kind": kind,
            "at_ms": context.clock_ms,
            **context.state,
        }


FLUSHED_SUMS_SQL = f"""
    WITH RECURSIVE arrivals AS (SELECT DISTINCT key, arrival_ms FROM ticks),
    hops AS MATERIALIZED (
        SELECT *, min(arrival_ms) OVER (
            PARTITION BY key ORDER BY arrival_ms
            RANGE BETWEEN 5001 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ms
        FROM arrivals),
    opened AS (
        SELECT key, min(arrival_ms) AS at_ms FROM arrivals GROUP BY key
        UNION ALL
        SELECT hops.key, next_ms FROM opened JOIN hops
        ON opened.key IS NOT DISTINCT FROM hops.key AND at_ms = arrival_ms AND next_ms IS NOT NULL)
    SELECT key, 'open' AS kind, at_ms, 0::BIGINT AS records, 0::BIGINT AS total FROM opened
    UNION ALL
    SELECT ticks.key, 'flush', at_ms + 5000, count(*), {sql.VALUE_SUM}
    FROM ticks ASOF JOIN opened
    ON ticks.key IS NOT DISTINCT FROM opened.key AND arrival_ms >= at_ms
    GROUP BY ALL
"""


def user_keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``FlushAfterDelay`` in batch mode, as in a backfill, and return its output."""
    return process_by_key(TICKS.read(spark, data_dir), FlushAfterDelay())


def user_keyed_process_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``FlushAfterDelay`` on a stream and return its output."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(close=True)
        replay.run(run_keyed_process, process=FlushAfterDelay())
    return replay.table("emitted")
