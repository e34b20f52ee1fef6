"""User-defined record functions and keyed processes."""

import random
from dataclasses import replace

from keytally.checkpoints.saved import load_carryover_state
from keytally.functions.clock import MAX_TIMESTAMP_MS
from keytally.jobs.timers import run_keyed_process
from keytally.operators.mapping import map_records
from keytally.operators.process import KeyedProcess, process_by_key
from keytally.plans.user_code import FlushAfterDelay
from keytally.streaming.process import build_state_layout
from tests.odd_tables import generate_edge_case_records
from tests.support import (
    FAST_SETTINGS,
    TIMER_FIRINGS,
    TIMER_RECORDS,
    create_df,
    land,
    sorted_rows,
    read_table_rows,
)


def test_map_records_isolates_failures_per_record(spark):
    def convert(record):
        return {"half": {1: 7, 2: "seven", 3: 2**40, 4: None}[record["value"]]}

    records_df = create_df(
        spark, [(value, "k", value, 0, 0) for value in range(1, 6)]
    ).coalesce(1)
    rows = sorted_rows(map_records(records_df, convert, "half INT"))
    assert [(half, error is not None) for _, half, error in rows] == [
        (7, False),
        (None, True),
        (None, True),
        (None, False),
        (None, True),
    ]


def total_at_event_timers():
    class TotalAtEventTimers(KeyedProcess):
        state_schema = "total BIGINT"
        output_schema = "timer_ms BIGINT, fire_ms BIGINT, total BIGINT"

        def on_record(self, record, context):
            if record["value"] is None:
                return [{"fire_ms": context.clock_ms}]
            context.state = {
                "total": (context.state or {"total": 0})["total"] + record["value"]
            }
            context.set_event_timer(record["ts_ms"] + 5_000)
            return []

        def on_timer(self, context):
            yield {
                "timer_ms": context.watermark_ms,
                "fire_ms": context.clock_ms,
                **context.state,
            }

    return TotalAtEventTimers()


RECORDS = [*TIMER_RECORDS, (7, "k", None, None, 22_000)]
EXPECTED_ROWS = [
    (None, 22_000, None),
    *((fire_ms - 5_000, fire_ms, total) for _, fire_ms, total, _ in TIMER_FIRINGS),
]


def test_batch_handlers_receive_records_and_timers_in_order(spark):
    emitted_df = process_by_key(
        create_df(spark, reversed(RECORDS)), total_at_event_timers()
    )
    assert sorted_rows(emitted_df) == EXPECTED_ROWS


def test_handler_state_and_timers_persist_across_restart(feed, output):
    land(feed, reversed(RECORDS[:3]))
    run_keyed_process(
        feed.stream(), output, FAST_SETTINGS, process=total_at_event_timers()
    )
    land(feed, reversed(RECORDS[3:]))
    feed.close()
    run_keyed_process(
        feed.stream(), output, FAST_SETTINGS, process=total_at_event_timers()
    )
    assert (
        read_table_rows(output, "emitted", "timer_ms", "fire_ms", "total")
        == EXPECTED_ROWS
    )


def test_timer_fires_after_all_same_millisecond_records_and_clears_state(
    spark, feed, output
):
    land(feed, [(1, None, 1, 0, 0), (2, None, 2, 0, 5_000)], [(3, None, 4, 0, 5_000)])
    feed.heartbeat(5_001)
    run_keyed_process(feed.stream(), output, FAST_SETTINGS, process=FlushAfterDelay())
    emitted_rows = read_table_rows(
        output, "emitted", "at_ms", "kind", "records", "total"
    )
    assert emitted_rows == [(0, "open", 0, 0), (5_000, "flush", 3, 7)]
    saved_state = load_carryover_state(
        spark,
        FAST_SETTINGS.checkpoint_for(output),
        build_state_layout(FlushAfterDelay()),
    )
    assert saved_state.keyed().isEmpty() and saved_state.held().isEmpty()


def test_streaming_in_small_batches_matches_batch_result(spark, feed, output):
    records_df = create_df(spark, generate_edge_case_records(random.Random(2), 1_500))
    feed.land(records_df, files=9, complete_before_ms=MAX_TIMESTAMP_MS)
    settings = replace(
        FAST_SETTINGS, spark_conf={"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    stream = replace(feed, files_per_batch=3).stream()
    run_keyed_process(stream, output, settings, process=FlushAfterDelay())
    expected_df = process_by_key(records_df, FlushAfterDelay())
    assert read_table_rows(output, "emitted", *expected_df.columns) == sorted_rows(
        expected_df
    )


def test_hot_key_batching_skips_most_on_record_calls_with_same_result(spark):
    class CallCountingProcess(FlushAfterDelay):
        def on_record(self, record, context):
            yield from super().on_record(record, context)
            yield {"kind": "call"}

    records_df = spark.range(50_010).selectExpr(
        "id AS seq", "'k' AS key", "2 AS value", "id AS ts_ms"
    )
    emitted_df = process_by_key(
        records_df.withColumn("arrival_ms", records_df.seq), CallCountingProcess()
    )
    flushes = sorted_rows(
        emitted_df.filter("kind = 'flush'"), "at_ms", "records", "total"
    )
    assert flushes == [(at_ms, 5_001, 10_002) for at_ms in range(5_000, 50_010, 5_001)]
    assert emitted_df.filter("kind = 'call'").count() < 5_000
