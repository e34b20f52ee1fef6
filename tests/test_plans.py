"""Tests that each deterministic built-in query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from keytally.operators.running import MIN_BLOCK_ROWS_CONF
from keytally.plans import (
    checkpoints,
    ingest,
    loads,
    monitoring,
    saved_state,
    timers,
    totals,
    upgrades,
    user_code,
    windows,
)
from keytally.session import scoped_conf
from tests.support import assert_same_rows, open_tables, get_shared_data_dir

SQL_BY_PLAN = {
    totals.keyed_total: totals.KEYED_TOTAL_SQL,
    totals.running_total: totals.RUNNING_TOTAL_SQL,
    totals.rolling_sum: totals.ROLLING_SUM_SQL,
    totals.rolling_sum_job: totals.ROLLING_COUNTER_SUM_SQL,
    totals.resume_running_totals: totals.RESUMED_TOTALS_SQL,
    totals.sum_side_output_stream: totals.SUM_SIDE_OUTPUT_SQL,
    totals.keyed_total_upsert_stream: totals.UPSERTED_TOTALS_SQL,
    totals.totals_without_resends_stream: totals.DEDUPLICATED_TOTALS_SQL,
    timers.event_timer: timers.EVENT_FIRINGS_SQL,
    timers.event_timer_stream: timers.EVENT_FIRINGS_SQL,
    timers.processing_timer: timers.PROCESSING_FIRINGS_SQL,
    timers.processing_timer_stream: timers.PROCESSING_FIRINGS_SQL,
    timers.clear_on_timer: timers.CLEARED_AMOUNTS_SQL,
    timers.clear_on_timer_stream: timers.TOTALS_SINCE_RESET_SQL,
    timers.running_total_job: timers.PRINTED_TOTALS_SQL,
    timers.timer_log_job: timers.TIMER_LOG_SQL,
    timers.event_time_reorder_job: timers.RELEASED_RECORDS_SQL,
    windows.cumulative_with_reset: windows.CUMULATIVE_SQL,
    windows.midnight_reset_job: windows.ON_TIME_CUMULATIVE_SQL,
    windows.cumulative_dense: windows.DENSE_CUMULATIVE_SQL,
    windows.cumulative_dense_stream: windows.ON_TIME_DENSE_CUMULATIVE_SQL,
    windows.cumulative_local_midnight: windows.LOCAL_MIDNIGHT_SQL,
    windows.cumulative_short_cycle_stream: windows.SHORT_CYCLE_SQL,
    windows.tumbling_sum: windows.TUMBLING_SUM_SQL,
    windows.tumbling_sum_stream: windows.ON_TIME_TUMBLING_SUM_SQL,
    windows.late_records_merge: windows.MERGED_TOTALS_SQL,
    windows.incremental_daily_totals: windows.DAILY_UPSERTS_SQL,
    windows.lines_to_hourly_totals_stream: windows.CUMULATIVE_FROM_LINES_SQL,
    loads.source_feeds: loads.GENERATED_FEEDS_SQL,
    loads.load_tuple_lines: loads.PARSED_LINES_SQL,
    loads.export_text_lines: loads.EXPORTED_LINES_SQL,
    loads.validation_gate: loads.DELIVERY_VALIDATION_SQL,
    loads.quarantine_bad_records: loads.QUARANTINE_SQL,
    ingest.ingest_no_restart: ingest.BEFORE_FIRST_INVALID_SQL,
    ingest.ingest_fixed_delay_restart: ingest.VALID_LINES_SQL,
    ingest.ingest_failure_rate_restart: ingest.VALID_TIMESTAMPED_SQL,
    ingest.ingest_default_restart: ingest.PRINTED_LINES_SQL,
    ingest.ingest_run_scoped_checkpoint: ingest.RELOADED_RUNS_SQL,
    ingest.ingest_retained_checkpoint: ingest.RESUMED_RUNS_SQL,
    ingest.ingest_until_give_up: ingest.ATTEMPTS_SQL,
    ingest.ingest_repair_and_resume: ingest.DESTINATIONS_SQL,
    ingest.compact_output_job: ingest.PARTLY_COMPACTED_SQL,
    upgrades.rollback_and_replay_job: upgrades.RESTORED_AND_WITHDRAWN_SQL,
    upgrades.upgrade_add_side_output: upgrades.SUMS_AND_DIVERTED_SQL,
    upgrades.upgrade_state_shape: upgrades.COUNTING_TOTALS_SQL,
    upgrades.upgrade_add_midnight_reset: upgrades.TOTALS_WITH_ADDED_RESET_SQL,
    upgrades.backfill_then_stream: upgrades.TOTALS_AFTER_BACKFILL_SQL,
    user_code.user_record_map: user_code.MAPPED_RECORDS_SQL,
    user_code.user_keyed_process: user_code.FLUSHED_SUMS_SQL,
    user_code.user_keyed_process_stream: user_code.FLUSHED_SUMS_SQL,
    monitoring.watermark_lateness: monitoring.LATENESS_FLAGS_SQL,
    monitoring.lag_tradeoff: monitoring.LAG_COSTS_SQL,
    monitoring.feed_health_stream: monitoring.FEED_HEALTH_SQL,
    monitoring.counter_restart_audit: monitoring.COUNTER_ATTEMPTS_SQL,
    saved_state.saved_state_timers: saved_state.PENDING_TIMERS_SQL,
    checkpoints.checkpoint_listing_job: checkpoints.LISTING_SQL,
    checkpoints.operator_state_sizes: checkpoints.OPERATOR_SIZES_SQL,
    checkpoints.key_group_coverage: checkpoints.KEY_GROUP_COVERAGE_SQL,
    checkpoints.state_growth_forecast: checkpoints.GROWTH_FORECAST_SQL,
    checkpoints.shared_file_usage: checkpoints.FILE_USAGE_SQL,
    checkpoints.checkpoint_upload_bytes: checkpoints.UPLOAD_SIZES_SQL,
    checkpoints.orphan_state_files: checkpoints.ORPHAN_FILES_SQL,
    checkpoints.damaged_state_files: checkpoints.DAMAGED_FILES_SQL,
    checkpoints.latest_restorable_checkpoint: checkpoints.LATEST_RESTORABLE_SQL,
    checkpoints.upgrade_state_match: checkpoints.RESTORE_COMPARISON_SQL,
    checkpoints.restore_lineage: checkpoints.RESTORE_ROOTS_SQL,
    checkpoints.shared_file_groups: checkpoints.FILE_SHARING_GROUPS_SQL,
    checkpoints.restore_cost_audit: checkpoints.RESTORE_COSTS_SQL,
    checkpoints.failure_rate_audit: checkpoints.STOP_BURSTS_SQL,
    checkpoints.checkpoint_relocation_job: checkpoints.RELOCATED_FILES_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd rows, split keys"])
def data_dir(request, spark):
    if request.param.startswith("sf"):
        yield get_shared_data_dir(request.param)
    else:
        # Lower the hot-key threshold so this small dataset exercises the large-input code path.
        with scoped_conf(spark, {MIN_BLOCK_ROWS_CONF: "1"}):
            yield request.getfixturevalue("odd_data")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each leaves most cores idle on small inputs."""
    tests = (test for test in request.session.items if test.module is request.module)
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {query: pool.submit(query, spark, data_dir) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_PLAN, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    with open_tables(data_dir) as database:
        assert_same_rows(results[query].result(), database, SQL_BY_PLAN[query])
