"""Tests that running aggregates are independent of key splitting and distribute hot keys."""

import random
import re

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from keytally.operators.running import (
    MIN_BLOCK_ROWS_CONF,
    first_so_far,
    last_before,
    max_before,
    add_running_aggregates,
    sum_so_far,
)
from keytally.operators.timers import timer_firings
from keytally.operators.totals import running_totals
from keytally.session import scoped_conf
from tests.support import create_df, sorted_rows


def compute_expected_rows(rows):
    values_by_key = {}
    for key, tick, seq, value in sorted_rows(rows):
        preceding = values_by_key.setdefault(key, [])
        values = preceding if value is None else [*preceding, value]
        first = (values or [None])[0]
        last = (preceding or [None])[-1]
        yield key, tick, seq, value, sum(values), first, last, max(
            preceding, default=None
        )
        values_by_key[key] = values


@pytest.mark.parametrize("min_block_rows", [1, 100, 1_000_000])
def test_running_aggregates_match_reference_implementation(spark, min_block_rows):
    rng = random.Random(min_block_rows)
    keys = ["hot", "hot", None, None, "", "cold"]
    ticks = [None, -1, 0, 0, 0, 2**62]
    rows = [
        (
            rng.choice(keys),
            rng.choice(ticks),
            seq,
            rng.choice([None] * 20 + [-seq, seq]),
        )
        for seq in range(1_500)
    ]
    value = col("value")
    aggregates = {
        f.__name__: f(value)
        for f in (sum_so_far, first_so_far, last_before, max_before)
    }
    df = create_df(spark, rows, "key STRING, tick BIGINT, seq BIGINT, value INT")
    with scoped_conf(spark, {MIN_BLOCK_ROWS_CONF: str(min_block_rows)}):
        assert sorted_rows(
            add_running_aggregates(df, ("tick", "seq"), aggregates)
        ) == list(compute_expected_rows(rows))


@pytest.fixture
def one_burst(spark):
    """Yield 80,000 records that share one key and arrive in the same millisecond."""
    conf = {
        MIN_BLOCK_ROWS_CONF: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_conf(spark, conf):
        yield spark.range(80_000).selectExpr(
            "id AS seq",
            "if(id < 0, 'cold', 'hot') AS key",
            "1 AS value",
            "id DIV 1000000 AS ts_ms",
            "id DIV 1000000 AS arrival_ms",
        )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(one_burst):
    totals_df = running_totals(one_burst)
    assert totals_df.filter("total != seq + 1").isEmpty()
    counts_df = totals_df.groupBy(spark_partition_id()).agg(count_if(col("total") > 0))
    partition_sizes = [row[1] for row in counts_df.collect()]
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 80_000 / 3


def test_timers_are_deduplicated_across_blocks(one_burst):
    assert sorted_rows(timer_firings(one_burst)) == [("hot", 5_000, 10_000, 80_000)]


def test_running_totals_shuffles_only_input_columns_and_sorts_once(spark, capsys):
    records_df = create_df(spark, [(1, "k", 1, 0, 0)])
    running_totals(records_df).explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == [
        str(len(records_df.columns))
    ], plan
    assert len(re.findall(r"\(\d+\) Sort\b", plan)) == 1, plan
