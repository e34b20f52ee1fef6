"""Tests for the command-line interface."""

import pytest

from keytally.cli import (
    BATCH_JOBS,
    FEED_JOBS,
    STREAM_JOBS,
    build_parser,
    main,
    read_settings,
)
from keytally.jobs.ingest import UNLIMITED_SETTINGS
from keytally.sources.tables import TICKS
from keytally.streaming.restart import FailureRate, Unlimited
from keytally.streaming.settings import cancelled
from tests.support import TIMER_RECORDS, read_table_rows, read_text_lines, write_tables


def parse_settings(flags):
    args = build_parser().parse_args(
        f"ingest-and-print --input a --output b {flags}".split()
    )
    return read_settings(UNLIMITED_SETTINGS, args)


def test_flags_override_only_specified_settings():
    assert parse_settings("") == UNLIMITED_SETTINGS
    assert parse_settings("--restart-deadline-ms 9").restart == Unlimited(deadline_ms=9)
    settings = parse_settings(
        "--follow --restart failure-rate --restart-max-failures 2"
    )
    assert (settings.until, settings.restart) == (
        cancelled,
        FailureRate(max_failures=2),
    )
    assert settings.interval_ms == 2_000
    with pytest.raises(SystemExit, match="Unlimited has no setting max_failures"):
        parse_settings("--restart-max-failures 2")


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for command in [*FEED_JOBS, *STREAM_JOBS, *BATCH_JOBS]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert "--output" in capsys.readouterr().out


def test_chained_commands_run_end_to_end(tmp_path):
    def run(command, source, target):
        main(
            [
                *command.split(),
                f"--input={data_dir}/{source}",
                f"--output={data_dir}/{target}",
            ]
        )

    data_dir = write_tables(tmp_path, {TICKS: TIMER_RECORDS})
    window_flags = "--cycle-step-ms 5000 --cycle-period-ms 20000"
    run("land --close", "ticks.parquet", "feed")
    run(f"period-totals --state-shards 1 {window_flags}", "feed", "published")
    assert read_table_rows(data_dir, "published/totals", "total") == [
        (3,),
        (7,),
        (15,),
        (32,),
    ]
    run(f"merge-late {window_flags}", "published", "merged")
    assert read_table_rows(data_dir, "merged/period_totals/changes/version=1", "total")[
        0
    ] == (19,)
    run("inspect operators", "published/_checkpoint", "operators")
    assert read_table_rows(data_dir, "operators", "operator_id", "shards") == [
        (-1, 1),
        (0, 1),
    ]

    process_flag = "--process keytally.plans.user_code:FlushAfterDelay"
    run(f"keyed-process --state-shards 1 {process_flag}", "feed", "flushed")
    assert read_table_rows(data_dir, "flushed/emitted", "total")[-3:] == [
        (3,),
        (12,),
        (48,),
    ]
    run("quarantine --rule-divisor 16", "ticks.parquet", "split")
    assert read_table_rows(data_dir, "split/quarantine", "value") == [(16,), (32,)]
    run("query totals.keyed_total", "", "keyed")
    assert read_table_rows(data_dir, "keyed", "key", "total") == [("k", 63)]


def test_commands_accept_time_zones_dates_and_old_checkpoints(tmp_path):
    def run(command):
        main(command.replace("~", str(tmp_path)).split())

    run("generate counter --records 10 --output ~/made")
    run("ingest-plain --time-zone Asia/Kolkata --input ~/made --output ~/plain")
    run("compact --table ~/plain/records")
    assert read_table_rows(tmp_path, "plain/records", "value") == [
        (value,) for value in range(1, 10)
    ]
    run("daily-totals --last-day 1970-01-01 --input ~/made --output ~/daily")
    assert read_table_rows(tmp_path, "daily/daily_totals/changes", "total") == [(55,)]
    run("replay-clearing-timers --input ~/made --output ~/cleared")
    assert read_table_rows(tmp_path, "cleared/totals", "total")[-1] == (55,)

    run("land --complete-before-ms 10001 --files 1 --input ~/made --output ~/feed")
    run(
        "timer-log --state-shards 1 --time-zone Europe/Berlin --input ~/feed --output ~/log"
    )
    log_lines = read_text_lines(tmp_path, "log/timer_log")
    assert log_lines == [
        "onTimer-->01:00:05 Watermark -->01:00:05",
        "onTimer--sumState_value :55",
    ]
    run(
        "upgrade-to-counting --old-checkpoint ~/log/_checkpoint --input ~/feed --output ~/new"
    )
    assert read_table_rows(tmp_path, "new/totals/changes", "total") == [(55,)]
