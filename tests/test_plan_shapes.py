"""Tests for physical plan properties that affect performance on large inputs."""

import pytest

from keytally.operators.joins import join_aggregate
from keytally.operators.running import MIN_BLOCK_ROWS_CONF
from keytally.plans import checkpoints, loads, monitoring, timers, totals, windows
from keytally.session import scoped_conf

# Maximum number of shuffles allowed in each lazy query's plan.
EXPECTED_SHUFFLE_COUNTS = {
    totals.keyed_total: 1,
    totals.running_total: 1,
    totals.rolling_sum: 1,
    timers.event_timer: 1,
    timers.processing_timer: 1,
    timers.clear_on_timer: 1,
    windows.tumbling_sum: 1,
    windows.cumulative_with_reset: 2,
    windows.cumulative_dense: 2,
    loads.source_feeds: 2,
    monitoring.watermark_lateness: 1,
    monitoring.lag_tradeoff: 2,
    monitoring.arrival_delay_quantiles: 2,
    monitoring.live_keys_estimate: 3,
    monitoring.counter_restart_audit: 3,
    checkpoints.operator_state_sizes: 1,
    checkpoints.key_group_coverage: 1,
    checkpoints.state_growth_forecast: 1,
    checkpoints.shared_file_usage: 2,
}


@pytest.fixture
def plan_of(spark, odd_data, capsys):
    def explain(query):
        with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, odd_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_is_parallel_and_jvm_only(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Exchange ") <= EXPECTED_SHUFFLE_COUNTS[query], plan
    for operator in [
        "SinglePartition",
        "Cartesian",
        "Broadcast",
        "Python",
        "InArrow",
        "InPandas",
    ]:
        assert operator not in plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (totals.running_total, 3),
        (timers.clear_on_timer, 3),
        (monitoring.counter_restart_audit, 4),
    ],
)
def test_key_splitting_uses_two_scans_and_bounded_shuffles(
    spark, plan_of, query, shuffles
):
    with scoped_conf(spark, {MIN_BLOCK_ROWS_CONF: "1"}):
        plan = plan_of(query)
    assert plan.count("FileScan ") == 2, plan
    assert plan.count("Exchange hashpartitioning") <= shuffles, plan


def test_plan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(windows.cumulative_with_reset)
    assert "PushedFilters: [IsNotNull(ts_ms)]" in plan
    assert "ReadSchema: struct<key:string,value:int,ts_ms:bigint>" in plan
    assert "partial_sum" in plan


def test_size_audit_prunes_file_path_column(spark, plan_of):
    with scoped_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = plan_of(checkpoints.operator_state_sizes)
    assert "size_bytes:bigint" in plan
    assert "file_path" not in plan


def test_join_aggregate_uses_skew_join_for_hot_key(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with scoped_conf(spark, skew_join_conf):
        df = spark.range(30_000, numPartitions=8).selectExpr(
            "id", "if(id % 9 > 0, 0, id) AS k"
        )
        joined_df = join_aggregate(df, df.groupBy("k").count(), "k")
        assert len(joined_df.collect()) == 30_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
