"""Streaming totals jobs: exactly-once output, upserts, state eviction and upgrades."""

from dataclasses import replace

import pytest

from keytally.checkpoints.saved import (
    committed_files,
    load_carryover_state,
    saved_totals,
)
from keytally.functions.clock import DAY_MS, HOUR_MS
from keytally.jobs import totals, upgrades
from keytally.plans.replay import STOP_MS, TransientFault, inject_failures_after
from keytally.plans.upgrades import upgrade_add_side_output
from keytally.sources.tables import TICKS
from keytally.streaming.restart import FixedDelay
from tests.support import (
    FAST_SETTINGS,
    count_carried_rows_by_batch,
    snapshot_folder,
    create_df,
    land,
    simulate_executor_loss,
    sorted_rows,
    count_state_rows,
    read_table_rows,
    read_text_lines,
    write_tables,
)

RESTART_SETTINGS = replace(FAST_SETTINGS, restart=FixedDelay(delay_ms=0))


def test_outputs_and_state_recover_from_failure_after_any_write(feed, output):
    land(feed, [(1, "k", 1, 0, 1_000)], [(2, "k", 2, 0, 2_999)])
    totals.print_totals_with_side_output(
        feed.stream(), output, inject_failures_after(RESTART_SETTINGS, 1, 2, 3)
    )
    assert read_text_lines(output, "lines") == [
        "当前currentValue : 1",
        "当前currentValue : 3",
    ]
    side_output_rows = read_table_rows(output, "sum-output", "clock", "total")
    assert side_output_rows == [("00:00:01", 1), ("00:00:02", 3)]


def test_executor_loss_between_writes_does_not_double_count(spark, feed, output):
    land(feed, [(1, "k", 1, 0, 1)], [(2, "k", 2, 0, 2)], [(3, "k", 4, 0, 3)])
    executor_loss_settings = replace(
        FAST_SETTINGS, on_write=lambda *_: simulate_executor_loss(spark)
    )
    totals.print_totals_with_side_output(feed.stream(), output, executor_loss_settings)
    assert read_table_rows(output, "sum-output", "total") == [(1,), (3,), (7,)]
    assert sorted_rows(
        saved_totals(spark, FAST_SETTINGS.checkpoint_for(output)), "total"
    ) == [(7,)]


def test_upserted_table_is_current_after_every_batch(spark, feed, output):
    table = totals.get_totals_table(spark, output)
    snapshots = []
    settings = replace(
        FAST_SETTINGS, on_write=lambda *_: snapshots.append(sorted_rows(table.read()))
    )
    land(feed, [(1, "a", 1, 0, 10), (2, None, None, 0, 10)], [(0, "a", 2, 0, 20)])
    totals.upsert_totals(feed.stream(), output, settings)
    assert snapshots == [
        [(None, 0, 2, 10), ("a", 1, 1, 10)],
        [(None, 0, 2, 10), ("a", 3, 0, 20)],
    ]


def test_record_is_evicted_from_state_after_dedup_window(spark, feed, output):
    land(feed, [(1, "k", 5, 0, 0), (2, "k", 7, 1, 1)], [(3, "k", 5, 0, HOUR_MS)])
    feed.heartbeat(HOUR_MS + 2)
    totals.tally_without_resends(feed.stream(), output, FAST_SETTINGS)
    assert sorted_rows(totals.read_dedup_stats(spark, output)) == [("k", 2, 1, 12)]
    checkpoint = FAST_SETTINGS.checkpoint_for(output)
    dedup_state_df = load_carryover_state(
        spark, checkpoint, totals.RECENT_RECORD_LAYOUT
    ).keyed()
    assert sorted_rows(dedup_state_df.drop("due_ms")) == [("k", 5, 0, HOUR_MS)]
    assert count_carried_rows_by_batch(checkpoint) == {0: 2, 1: 1}


def test_history_is_counted_once_across_restarts(spark, feed, output):
    history_df = create_df(spark, [(1, "k", 100, 0, 1)])
    for record in [(2, "k", 1, 0, 2), (3, "k", 2, 0, 3)]:
        land(feed, [record])
        upgrades.continue_from_history(
            feed.stream(), output, FAST_SETTINGS, history=history_df
        )
    assert read_table_rows(output, "totals", "opening_total", "total") == [
        (100, 101),
        (100, 103),
    ]


def test_upgrade_resumes_after_last_commit_and_allows_rollback(spark, feed, tmp_path):
    old_output = str(tmp_path / "old")
    new_output = str(tmp_path / "new")
    old_checkpoint = FAST_SETTINGS.checkpoint_for(old_output)
    land(feed, [(1, "silent", 1, 0, 1), (2, "k", 2, 0, 1)], [(3, "k", 4, 0, 1)])
    with pytest.raises(TransientFault):
        totals.upsert_sums(
            feed.stream(), old_output, inject_failures_after(FAST_SETTINGS, 2)
        )
    land(feed, [(4, "new", None, 0, 2)])
    feed.heartbeat(3)

    checkpoint_snapshot = snapshot_folder(old_checkpoint)
    resharded_settings = replace(FAST_SETTINGS, state_shards=3)
    with pytest.raises(TypeError, match="only a FeedFolder"):
        upgrades.upgrade_to_counting_totals(
            feed.stream(), new_output, old_checkpoint=old_checkpoint
        )
    upgrades.upgrade_to_counting_totals(
        feed, new_output, resharded_settings, old_checkpoint=old_checkpoint
    )
    assert committed_files(spark, FAST_SETTINGS.checkpoint_for(new_output)).count() == 3
    upgraded_rows = sorted_rows(totals.get_totals_table(spark, new_output).read())
    assert upgraded_rows == [("k", 6, 1), ("new", 0, 1), ("silent", 1, 0)]
    assert (
        spark.read.load(FAST_SETTINGS.checkpoint_for(new_output), "state-metadata")
        .first()
        .numPartitions
        == 3
    )
    assert snapshot_folder(old_checkpoint) == checkpoint_snapshot

    totals.upsert_sums(feed.stream(), old_output, FAST_SETTINGS)
    rolled_back_rows = sorted_rows(saved_totals(spark, old_checkpoint), "key", "total")
    assert rolled_back_rows == [row[:2] for row in upgraded_rows]


def test_upgrade_that_would_duplicate_published_rows_is_rejected(
    feed, output, tmp_path
):
    land(feed, [(1, "k", 1, 0, 1)])
    with pytest.raises(TransientFault):
        totals.append_running_totals(
            feed.stream(), output, inject_failures_after(FAST_SETTINGS, 1)
        )
    settings = replace(FAST_SETTINGS, checkpoint=str(tmp_path / "new"))
    old_checkpoint = FAST_SETTINGS.checkpoint_for(output)
    with pytest.raises(ValueError, match="finished its last batch"):
        upgrades.upgrade_to_midnight_reset(
            feed, output, settings, old_checkpoint=old_checkpoint, upgraded_ms=5
        )


def test_midnight_reset_after_upgrade_evicts_idle_keys(spark, feed, output, tmp_path):
    land(feed, [(1, "silent", 1, 0, 1), (2, "k", 2, 0, 1)])
    totals.append_running_totals(feed.stream(), output, FAST_SETTINGS)
    land(feed, [(3, "k", 4, 0, DAY_MS - 1), (4, "k", 8, 0, DAY_MS)])
    settings = replace(FAST_SETTINGS, checkpoint=str(tmp_path / "new"))
    upgrades.upgrade_to_midnight_reset(
        feed,
        output,
        settings,
        old_checkpoint=FAST_SETTINGS.checkpoint_for(output),
        upgraded_ms=5,
    )
    assert read_table_rows(output, "totals", "seq", "total") == [
        (1, 1),
        (2, 2),
        (3, 6),
        (4, 8),
    ]
    assert count_state_rows(spark, settings.checkpoint) == 1


def test_upgrade_mid_delivery_processes_remaining_files(spark, feed, tmp_path):
    old_output = str(tmp_path / "old")
    new_output = str(tmp_path / "new")
    feed.land(create_df(spark, [(seq, "k", 2**seq, 0, 0) for seq in range(6)]), files=3)
    with pytest.raises(TransientFault):
        totals.upsert_sums(
            feed.stream(), old_output, inject_failures_after(FAST_SETTINGS, 2)
        )
    upgrades.upgrade_to_counting_totals(
        feed,
        new_output,
        FAST_SETTINGS,
        old_checkpoint=FAST_SETTINGS.checkpoint_for(old_output),
    )
    assert sorted_rows(totals.get_totals_table(spark, new_output).read()) == [
        ("k", 63, 4)
    ]


def test_upgrade_can_start_without_new_input_and_rollback_is_idempotent(
    feed, output, tmp_path
):
    faulty_settings = replace(FAST_SETTINGS, checkpoint=str(tmp_path / "new"))
    old_checkpoint = FAST_SETTINGS.checkpoint_for(output)
    land(feed, [(1, "k", 10, 0, 1)])
    totals.append_running_totals(feed.stream(), output, FAST_SETTINGS)
    upgrades.upgrade_amount(
        feed, output, faulty_settings, old_checkpoint=old_checkpoint, amount="1"
    )
    land(feed, [(2, "k", 20, 0, 2)])
    upgrades.upgrade_amount(
        feed, output, faulty_settings, old_checkpoint=old_checkpoint, amount="1"
    )
    assert read_table_rows(output, "totals", "seq", "total") == [(1, 10), (2, 11)]
    for _ in range(2):
        upgrades.roll_back(
            feed.stream(),
            output,
            FAST_SETTINGS,
            faulty_checkpoint=faulty_settings.checkpoint,
        )
        assert read_table_rows(output, "totals", "seq", "total") == [(1, 10), (2, 30)]
        assert read_table_rows(output, "withdrawn", "seq", "total") == [(2, 11)]


def test_record_with_null_seq_raises_instead_of_being_dropped(feed, output):
    land(feed, [(None, "k", 7, 2, 2)])
    with pytest.raises(Exception, match=r"Record \(k,7\) has no seq"):
        totals.upsert_sums(feed.stream(), output, FAST_SETTINGS)


def test_upgrade_add_side_output_matches_expected_rows(spark, tmp_path):
    ticks = [(2, "k", 20, None, 0), (1, "k", None, 5, 1), (3, "k", -20, 6, STOP_MS)]
    ticks += [(4, "k", 1, 7, STOP_MS), (5, "k", 1, 7, STOP_MS)]
    ticks += [(6, None, None, 8, STOP_MS), (7, None, 3, 9, STOP_MS)]
    assert sorted_rows(
        upgrade_add_side_output(spark, write_tables(tmp_path, {TICKS: ticks}))
    ) == [
        (1, "main", "k", 20, None),
        (2, "main", "k", 20, None),
        (3, "side-output", "k", -20, 6),
        (4, "main", "k", 21, None),
        (5, "main", "k", 22, None),
        (6, "side-output", None, None, 8),
        (7, "main", None, 3, 9),
    ]
