"""Tests for feed folders, text line parsing and generated feeds."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from keytally.functions.clock import DAY_MS, arrival_day
from keytally.sources.generators import (
    STANDARD_COUNTERS,
    Counter,
    counter_stream,
    counter_table,
)
from keytally.sources.lines import parse_tuple_lines
from keytally.sources.tables import as_records
from tests.odd_tables import generate_edge_case_records
from tests.support import create_df, land, sorted_rows


def read_files_oldest_first(feed):
    files = sorted(
        Path(feed.path).rglob("part-*"), key=lambda file: file.stat().st_mtime_ns
    )
    return [pq.ParquetFile(file).read().to_pylist() for file in files]


@pytest.mark.parametrize("by_day", [False, True])
def test_landed_file_mtimes_follow_arrival_order(spark, feed, by_day):
    records = generate_edge_case_records(random.Random(0), 300)
    feed.land(
        create_df(spark, records), files=12, split_by=arrival_day() if by_day else None
    )
    assert sorted_rows(feed.read()) == sorted_rows(records)
    sort_keys = [
        sort_key
        for rows in read_files_oldest_first(feed)
        for sort_key in sorted((row["arrival_ms"], row["seq"]) for row in rows)
    ]
    assert sort_keys == sorted(sort_keys)


def test_duplicate_records_are_distributed_across_files(spark, feed):
    duplicates_df = spark.range(4_000, numPartitions=8).selectExpr(
        "1L AS seq", "'k' AS key", "1 AS value", "1L AS ts_ms", "1L AS arrival_ms"
    )
    feed.land(duplicates_df, files=4)
    assert max(map(len, read_files_oldest_first(feed))) <= 2_000


def test_out_of_order_delivery_is_rejected_without_partial_writes(feed):
    land(feed, [(1, "k", 1, 0, 100)], [])
    with pytest.raises(ValueError, match="begins at 99"):
        land(feed, [(2, "k", 1, 0, 99), (3, "k", 1, 0, 200)])
    feed.close()
    with pytest.raises(ValueError, match="begins at 300"):
        land(feed, [(4, "k", 1, 0, 300)])
    assert sorted_rows(feed.read(), "seq") == [(None,), (1,)]


def test_feed_clock_tracks_max_arrival_across_days_and_empty_deliveries(spark, feed):
    for rows in ([(1, "k", 1, 0, 5), (2, "k", 1, 0, 3 * DAY_MS)], []):
        feed.land(create_df(spark, rows), files=2, split_by=arrival_day())
    with pytest.raises(ValueError, match=f"begins at 6, before {3 * DAY_MS}"):
        land(feed, [(3, "k", 1, 0, 6)])


def test_feed_stream_rejects_plain_parquet_table(spark, feed):
    create_df(spark, [(1, "k", 1, 0, 0)]).write.parquet(feed.path)
    with pytest.raises(ValueError, match="not landed in order"):
        feed.stream()


def test_parse_tuple_lines_splits_on_last_two_commas(spark):
    # The invalid lines are intentionally malformed.
    expected = {
        "(key,1,2)": (True, "key", 1, 2),
        "((a,b)\n,-007,null)": (True, "(a,b)\n", -7, None),
        "(,null,0000000000000000000001)": (True, "", None, 1),
        "(null,2147483647,-1)": (True, None, 2**31 - 1, -1),
        "(key,2147483648,2)": (False, None, None, None),
        "(key,1,2)\n": (False, None, None, None),
        "(1,2)": (False, None, None, None),
        None: (False, None, None, None),
    }
    parsed_df = parse_tuple_lines(
        create_df(spark, [(line,) for line in expected], "line STRING")
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_as_records_maps_columns_and_rejects_null_seq(spark):
    events_df = create_df(
        spark, [(1, 7, 5, 9), (None, 7, 5, 9)], "id INT, user INT, value INT, at INT"
    )
    column_mapping = {
        "seq": "id",
        "key": "user",
        "ts_ms": "at",
        "arrival_ms": col("at") + 1,
    }
    assert as_records(events_df.dropna(), **column_mapping).collect() == [
        (1, "7", 5, 9, 10)
    ]
    with pytest.raises(SparkRuntimeException, match="must not be null"):
        as_records(events_df, **column_mapping).count()


def test_counter_table_timestamps_advance_by_counter_period(spark):
    df = counter_table(
        spark, STANDARD_COUNTERS["counter_from_2"], records=2, started_ms=7
    )
    assert df.collect() == [(0, "key", 2, 7, 7), (1, "key", 3, 507, 507)]


def test_counter_wraps_on_int32_overflow(spark):
    values_df = spark.range(2**31 - 2, 2**31).select(Counter().value(col("id")))
    assert values_df.collect() == [(2**31 - 1,), (-(2**31),)]


def test_counter_stream_increments_per_source(spark, output):
    collected_rows = []
    query = (
        counter_stream(spark, Counter(start=2, period_ms=250), sources=2)
        .writeStream.foreachBatch(
            lambda batch_df, _: collected_rows.extend(batch_df.collect())
        )
        .option("checkpointLocation", output)
        .start()
    )
    for _ in range(300):
        if collected_rows or query.awaitTermination(0.1):
            break
    query.stop()
    first_rows = [(row.key, row.value) for row in sorted(collected_rows)[:4]]
    assert first_rows == [("key-0", 2), ("key-1", 2), ("key-0", 3), ("key-1", 3)]
