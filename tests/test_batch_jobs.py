"""Tests for batch job outputs and rerun behavior."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from keytally.functions.clock import DAY_MS
from keytally.jobs import loads, restatement
from keytally.sources.tables import CHECKPOINT_SCHEMA, LINE_SCHEMA, TICKS
from tests.support import (
    snapshot_folder,
    create_df,
    land,
    sorted_rows,
    read_table_rows,
    read_text_lines,
)


def test_load_lines_parses_valid_lines_and_quarantines_malformed_ones(spark, output):
    # The second line is intentionally truncated.
    loads.load_lines(
        create_df(spark, [(1, "(k,1,2)", 0), (2, "(k,1", 0)], LINE_SCHEMA), output
    )
    assert read_table_rows(output, "records", "line_id", "key", "value", "ts_ms") == [
        (1, "k", 1, 2)
    ]
    assert read_table_rows(output, "quarantine", "line_id", "line") == [(2, "(k,1")]


def test_split_quarantines_bad_records_without_overwriting_existing_tables(
    spark, output
):
    records_df = create_df(
        spark, [(1, "k", 1, 0, 0), (2, "k", 20, 0, 0), (3, None, 1, None, 0)]
    )
    loads.split_off_bad_records(records_df, output)
    with pytest.raises(AnalysisException, match="already exists"):
        loads.split_off_bad_records(records_df.limit(0), output)
    assert read_table_rows(output, "clean", "seq") == [(1,)]
    assert read_table_rows(output, "quarantine", "seq") == [(2,), (3,)]


def test_quality_gate_rejects_only_deliveries_with_a_bad_record(spark, output):
    records = [
        (1, "k", 1, 0, 0),
        (2, "k", 20, 0, 1),
        (3, "k", 1, 0, DAY_MS),
        (4, None, 1, 0, 0),
    ]
    loads.gate_deliveries(create_df(spark, records), output)
    assert read_table_rows(output, "records", "seq") == [(3,), (4,)]


def test_export_rerun_appends_only_new_records(feed, output):
    land(feed, [(1, "闸", 1, 0, 120), (2, "闸", 1, 0, 120)])
    for _ in range(2):
        loads.export_lines(feed.stream(), output)
    land(feed, [(3, None, None, 0, DAY_MS)])
    loads.export_lines(feed.stream(), output)
    first_day_lines = read_text_lines(output, "lines/arrival_day=1970-01-01")
    assert first_day_lines == ["(闸,1,1970-01-01 00:00:00.12)"] * 2
    second_day_lines = read_text_lines(output, "lines/arrival_day=1970-01-02")
    assert second_day_lines == ["(null,null,1970-01-02 00:00:00.0)"]


def test_unreadable_checkpoints_are_reported(spark, output):
    checkpoints = [(1, 7, 0, None), (2, 7, 0, []), (3, 7, 0, [("sum", 1, 1, None)])]
    loads.list_checkpoints(create_df(spark, checkpoints, CHECKPOINT_SCHEMA), output)
    assert read_table_rows(output, "unreadable", "checkpoint_id") == [(1,)]
    assert read_table_rows(output, "listing", "checkpoint_id", "item") == [
        (3, "operator")
    ]


def test_daily_load_restates_earlier_days_and_defers_incomplete_day(spark, output):
    def load(records, last_day):
        restatement.load_daily_totals(
            create_df(spark, records), output, last_day=last_day
        )

    records = [
        (1, None, 1, 0, 0),
        (2, None, 2, 0, 2 * DAY_MS),
        (3, None, 4, 0, 3 * DAY_MS - 1),
    ]
    load(records[:2], date(1970, 1, 2))
    load(records, date(1970, 1, 3))
    snapshot = snapshot_folder(output)
    load(records, date(1970, 1, 3))

    assert snapshot_folder(output) == snapshot
    upserts_df = restatement.read_daily_upserts(spark, output)
    assert sorted_rows(upserts_df, "total", "action") == [
        (1, "inserted"),
        (7, "updated"),
    ]
    totals_df = restatement.get_daily_totals_table(spark, output).read()
    assert sorted_rows(totals_df, "key", "event_day", "total") == [
        (None, date(1970, 1, 1), 7)
    ]
    with pytest.raises(ValueError, match="a day before"):
        load([(4, None, 4, 0, DAY_MS)], date(1970, 1, 3))


def test_daily_load_pushes_down_filter_to_skip_loaded_days(spark, odd_data, capsys):
    restatement.filter_pending_records(
        TICKS.read(spark, odd_data), [0, 1], date.max
    ).explain("formatted")
    [pushed_filters] = (
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert (
        f"Or(LessThan(arrival_ms,0),GreaterThanOrEqual(arrival_ms,{2 * DAY_MS}))"
        in pushed_filters
    )
