"""Tests for concurrent writes of micro-batch outputs."""

import threading
from dataclasses import replace

import pytest

from keytally.plans.replay import TransientFault
from keytally.storage import list_child_names
from keytally.streaming.runner import run_stream
from tests.support import FAST_SETTINGS, TIMER_RECORDS, land, read_table_rows

TABLES = ("first", "second", "third")


def copy_to_all(batch):
    batch.load()
    for name in TABLES:
        batch.append(name, batch.rows)


def test_loaded_batch_writes_outputs_concurrently(feed, output):
    land(feed, TIMER_RECORDS)
    write_barrier = threading.Barrier(len(TABLES), timeout=60)
    settings = replace(FAST_SETTINGS, on_write=lambda *_: write_barrier.wait())
    run_stream(feed.stream(), output, settings, copy_to_all)
    assert all(
        len(read_table_rows(output, name, "seq")) == len(TIMER_RECORDS)
        for name in TABLES
    )


def test_write_error_fails_batch_and_restart_writes_no_duplicates(spark, feed, output):
    def fail_second_table(path, _):
        if path.endswith("second"):
            raise TransientFault(path)

    land(feed, TIMER_RECORDS[:2], TIMER_RECORDS[2:])
    with pytest.raises(TransientFault):
        run_stream(
            feed.stream(),
            output,
            replace(FAST_SETTINGS, on_write=fail_second_table),
            copy_to_all,
        )
    assert (
        list_child_names(spark, f"{FAST_SETTINGS.checkpoint_for(output)}/commits") == []
    )
    run_stream(feed.stream(), output, FAST_SETTINGS, copy_to_all)
    for name in TABLES:
        assert read_table_rows(output, name, "seq") == [
            record[:1] for record in TIMER_RECORDS
        ]
