"""Command-line interface: ``keytally <command> --input PATH --output PATH [settings]``.

A job's keyword-only parameters are exposed as options. Rule, timer and cycle options expand to
one flag per dataclass field, such as ``--rule-divisor`` or ``--cycle-step-ms``.
"""

import inspect
import logging
import pkgutil
import signal
import threading
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields, replace
from datetime import date
from functools import partial
from typing import Any, get_args

from pyspark.sql import SparkSession

from keytally.checkpoints import inventory, saved
from keytally.functions.clock import MAX_TIMESTAMP_MS, HOURLY_CUMULATIVE_WINDOW
from keytally.functions.rules import VALUE_RULE
from keytally.jobs import (
    ingest,
    loads,
    monitoring,
    restatement,
    timers,
    totals,
    upgrades,
    windows,
)
from keytally.jobs.reorder import reorder_by_event_time
from keytally.operators.timers import EVENT_TIMER
from keytally.session import session_builder
from keytally.sinks.append import compact
from keytally.sources.feed import FeedFolder
from keytally.sources.generators import STANDARD_COUNTERS, counter_stream, counter_table
from keytally.sources.tables import (
    CHECKPOINT_SCHEMA,
    LINE_SCHEMA,
    PLAIN_RECORD_SCHEMA,
    RECORD_SCHEMA,
    STORED_FILE_SCHEMA,
    stream_files,
)
from keytally.streaming.restart import NO_RESTART, FailureRate, FixedDelay, Unlimited
from keytally.streaming.settings import Settings, cancelled, run_until_signalled

# Streaming jobs that depend on arrival order and therefore read from a feed directory.
FEED_JOBS = {
    "running-totals": totals.append_running_totals,
    "print-running-totals": timers.print_running_totals,
    "totals-with-side-output": totals.print_totals_with_side_output,
    "rolling-sums": totals.append_rolling_sums,
    "totals-without-resends": totals.tally_without_resends,
    "timers": timers.append_firings,
    "timer-log": timers.log_timers,
    "reorder": reorder_by_event_time,
    "clear-on-timer": timers.clear_totals_on_timer,
    "keyed-process": timers.run_keyed_process,
    "period-totals": windows.publish_period_totals,
    "tumbling-sums": windows.publish_tumbling_sums,
    "ingest-until-bad-record": ingest.feed_ending_ingest,
    "continue-from-history": upgrades.continue_from_history,
    "upgrade-to-counting": upgrades.upgrade_to_counting_totals,
    "upgrade-to-midnight-reset": upgrades.upgrade_to_midnight_reset,
    "upgrade-amount": upgrades.upgrade_amount,
    "roll-back": upgrades.roll_back,
    "feed-health": monitoring.watch_feed_health,
    "hot-keys": monitoring.watch_hot_keys,
}

# Streaming jobs that read any directory of Parquet files, paired with their input schemas.
STREAM_JOBS = {
    "upsert-sums": (totals.upsert_sums, RECORD_SCHEMA),
    "upsert-totals": (totals.upsert_totals, RECORD_SCHEMA),
    "wall-clock": (timers.run_on_wall_clock, RECORD_SCHEMA),
    "totals-from-lines": (windows.upsert_totals_from_lines, LINE_SCHEMA),
    "ingest": (ingest.quarantining_ingest, RECORD_SCHEMA),
    "ingest-strict": (ingest.strict_ingest, RECORD_SCHEMA),
    "ingest-fixed-delay": (ingest.fixed_delay_ingest, RECORD_SCHEMA),
    "ingest-failure-rate": (ingest.failure_rate_ingest, RECORD_SCHEMA),
    "ingest-and-print": (ingest.printing_ingest, RECORD_SCHEMA),
    "ingest-run-scoped": (ingest.run_scoped_ingest, RECORD_SCHEMA),
    "ingest-resumable": (ingest.resumable_ingest, RECORD_SCHEMA),
    "ingest-plain": (ingest.plain_ingest, PLAIN_RECORD_SCHEMA),
    "export-lines": (loads.export_lines, RECORD_SCHEMA),
}

# Batch jobs that read a Parquet table, paired with their input schemas.
BATCH_JOBS = {
    "load-lines": (loads.load_lines, LINE_SCHEMA),
    "quarantine": (loads.split_off_bad_records, RECORD_SCHEMA),
    "gate-deliveries": (loads.gate_deliveries, RECORD_SCHEMA),
    "daily-totals": (restatement.load_daily_totals, RECORD_SCHEMA),
    "replay-clearing-timers": (loads.replay_clearing_timers, RECORD_SCHEMA),
    "list-checkpoints": (loads.list_checkpoints, CHECKPOINT_SCHEMA),
    "relocate-checkpoints": (loads.relocate_checkpoints, CHECKPOINT_SCHEMA),
}

# Unbounded synthetic sources for trying out a streaming job without an input directory.
GENERATED_INPUTS = {
    f"generate:{name}": counter for name, counter in STANDARD_COUNTERS.items()
}

RESTART_POLICIES = {
    "none": NO_RESTART,
    "fixed-delay": FixedDelay(),
    "failure-rate": FailureRate(),
    "unlimited": Unlimited(),
}

CHECKPOINT_VIEWS = {
    "totals": saved.saved_totals,
    "timers": saved.pending_timers,
    "input-files": saved.committed_files,
    "operators": lambda spark, paths: inventory.list_stateful_operators(
        spark, paths.split(",")
    ),
    "state-files": lambda spark, paths: inventory.list_version_files(
        spark, paths.split(",")
    ),
}

# Options that are set field by field, with the base value to use if the job has no default.
_DATACLASS_OPTIONS = {
    "rule": VALUE_RULE,
    "timer": EVENT_TIMER,
    "cycle": HOURLY_CUMULATIVE_WINDOW,
}

# Options passed as an import name or table path, with their metavar and loader.
_OPTION_LOADERS = {
    "history": (
        "TABLE",
        lambda spark, path: spark.read.schema(RECORD_SCHEMA).parquet(path),
    ),
    "stored": (
        "TABLE",
        lambda spark, path: spark.read.schema(STORED_FILE_SCHEMA).parquet(path),
    ),
    "process": ("MODULE:CLASS", lambda _, name: pkgutil.resolve_name(name)()),
    "shape": ("MODULE:FUNCTION", lambda _, name: pkgutil.resolve_name(name)),
}

_PATH_FLAGS = ("--input", "--output")
_FILES_PER_BATCH = 1_000


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("keytally").setLevel(logging.INFO)
    args.run(session_builder(f"keytally {args.command}").getOrCreate(), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to a ``(spark, args)`` handler."""
    parser = ArgumentParser(prog="keytally")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable,
        handler: Callable,
        path_flags: Sequence[str] = _PATH_FLAGS,
    ) -> ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for flag in path_flags:
            subparser.add_argument(flag, required=True, metavar="PATH")
        subparser.set_defaults(run=handler)
        _add_options(subparser, job)
        return subparser

    feed_job_specs = {name: (job, RECORD_SCHEMA) for name, job in FEED_JOBS.items()}
    for name, (job, schema) in (feed_job_specs | STREAM_JOBS).items():
        subparser = add_command(name, job, partial(_run_stream_job, job, schema))
        subparser.add_argument(
            "--files-per-batch", type=int, default=_FILES_PER_BATCH, metavar="N"
        )
        if _get_default_settings(job):
            _add_settings(subparser)
    for name, (job, schema) in BATCH_JOBS.items():
        add_command(name, job, partial(_run_batch_job, job, schema))

    add_command("merge-late", restatement.merge_late_records, _merge_late)
    add_command("compact", compact, _compact, path_flags=["--table"])
    generate_parser = add_command(
        "generate", _generate, _generate, path_flags=["--output"]
    )
    generate_parser.add_argument("counter", choices=STANDARD_COUNTERS)
    generate_parser.add_argument(
        "--records", type=int, required=True, metavar="N", help="per source"
    )
    generate_parser.add_argument("--sources", type=int, default=1, metavar="N")
    land_parser = add_command("land", _append_to_feed, _append_to_feed)
    land_parser.add_argument(
        "--files", type=int, metavar="N", help="how many files to write"
    )
    land_parser.add_argument(
        "--complete-before-ms", type=int, metavar="N", help="end with a heartbeat"
    )
    land_parser.add_argument(
        "--close", action="store_true", help="end the feed after this delivery"
    )
    add_command("inspect", _inspect_checkpoint, _inspect_checkpoint).add_argument(
        "view", choices=CHECKPOINT_VIEWS
    )
    add_command("query", _run_query, _run_query).add_argument(
        "name", metavar="MODULE.QUERY"
    )
    return parser


def _run_stream_job(
    job: Callable, schema: str, spark: SparkSession, args: Namespace
) -> None:
    if args.input in GENERATED_INPUTS:
        feed = counter_stream(spark, GENERATED_INPUTS[args.input])
    elif args.command in FEED_JOBS:
        feed_folder = FeedFolder(spark, args.input, args.files_per_batch)
        feed = (
            feed_folder
            if job.__annotations__["feed"] is FeedFolder
            else feed_folder.stream()
        )
    else:
        feed = stream_files(spark, args.input, schema, args.files_per_batch)
    options = _read_options(spark, job, args)
    if defaults := _get_default_settings(job):
        options["settings"] = _with_graceful_shutdown(read_settings(defaults, args))
    job(feed, args.output, **options)


def _with_graceful_shutdown(settings: Settings) -> Settings:
    """Configure a continuously running job to stop gracefully on SIGINT or SIGTERM."""
    if settings.until is not cancelled:
        return settings
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return replace(settings, until=run_until_signalled(stop_event))


def _run_batch_job(
    job: Callable, schema: str, spark: SparkSession, args: Namespace
) -> None:
    input_df = spark.read.schema(schema).parquet(args.input)
    job(input_df, args.output, **_read_options(spark, job, args))


def _merge_late(spark: SparkSession, args: Namespace) -> None:
    job = restatement.merge_late_records
    job(spark, args.input, args.output, **_read_options(spark, job, args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    compact(spark, args.table, **_read_options(spark, compact, args))


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write a table of synthetic counter records as test input for other jobs."""
    counter = STANDARD_COUNTERS[args.counter]
    counter_table(spark, counter, args.records, args.sources).write.parquet(args.output)


def _append_to_feed(spark: SparkSession, args: Namespace) -> None:
    """Append a table of records to a feed directory as its next delivery."""
    records_df = spark.read.schema(RECORD_SCHEMA).parquet(args.input)
    complete_before_ms = MAX_TIMESTAMP_MS if args.close else args.complete_before_ms
    FeedFolder(spark, args.output).land(records_df, args.files, complete_before_ms)


def _inspect_checkpoint(spark: SparkSession, args: Namespace) -> None:
    """Export a view of a stopped job's checkpoint as a table.

    The operators and state-files views accept a comma-separated list of input directories.
    """
    CHECKPOINT_VIEWS[args.view](spark, args.input).write.parquet(args.output)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory and write the result as a table."""
    query = pkgutil.resolve_name(f"keytally.plans.{args.name}")
    query(spark, args.input).write.parquet(args.output)


def _get_default_settings(job: Callable) -> Settings | None:
    parameter = inspect.signature(job).parameters.get("settings")
    return parameter and parameter.default


def _add_settings(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    group.add_argument(
        "--checkpoint", metavar="PATH", help="by default OUTPUT/_checkpoint"
    )
    group.add_argument(
        "--interval-ms", type=int, metavar="N", help="time between micro-batches"
    )
    group.add_argument(
        "--state-shards", type=int, metavar="N", help="fixed by the first run"
    )
    group.add_argument(
        "--follow", action="store_true", help="keep running after catching up"
    )
    group.add_argument(
        "--restart", choices=RESTART_POLICIES, help="replaces the job's own policy"
    )
    for name, field_type in _get_restart_fields().items():
        _add_flag(group, f"restart_{name}", field_type)


def read_settings(defaults: Settings, args: Namespace) -> Settings:
    """Return a job's default settings with command-line overrides applied."""
    policy = RESTART_POLICIES[args.restart] if args.restart else defaults.restart
    policy_overrides = _get_provided_args(args, _get_restart_fields(), "restart_")
    if unknown_fields := policy_overrides.keys() - {
        field.name for field in fields(policy)
    }:
        raise SystemExit(
            f"{type(policy).__name__} has no setting {', '.join(sorted(unknown_fields))}"
        )
    overrides = _get_provided_args(args, ("checkpoint", "interval_ms", "state_shards"))
    if args.follow or args.input in GENERATED_INPUTS:
        overrides["until"] = cancelled
    return replace(defaults, restart=replace(policy, **policy_overrides), **overrides)


def _get_restart_fields() -> dict[str, Any]:
    return {
        f.name: f.type for policy in RESTART_POLICIES.values() for f in fields(policy)
    }


def _get_option_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_options(parser: ArgumentParser, job: Callable) -> None:
    for option in _get_option_parameters(job):
        required = option.default is option.empty
        if option.name in _DATACLASS_OPTIONS:
            for field in fields(_DATACLASS_OPTIONS[option.name]):
                default = getattr(option.default, field.name, None)
                _add_flag(parser, f"{option.name}_{field.name}", field.type, default)
        elif option.name in _OPTION_LOADERS:
            metavar, _ = _OPTION_LOADERS[option.name]
            parser.add_argument(f"--{option.name}", required=required, metavar=metavar)
        else:
            default = None if required else option.default
            _add_flag(parser, option.name, option.annotation, default, required)


def _read_options(
    spark: SparkSession, job: Callable, args: Namespace
) -> dict[str, Any]:
    options = {}
    for option in _get_option_parameters(job):
        name = option.name
        if name in _DATACLASS_OPTIONS:
            defaults = option.default or _DATACLASS_OPTIONS[name]
            if overrides := _get_provided_args(
                args, [field.name for field in fields(defaults)], f"{name}_"
            ):
                options[name] = replace(defaults, **overrides)
        elif (value := getattr(args, name)) is not None:
            options[name] = (
                _OPTION_LOADERS[name][1](spark, value)
                if name in _OPTION_LOADERS
                else value
            )
    return options


def _add_flag(
    group: Any, name: str, annotation: Any, default: Any = None, required: bool = False
) -> None:
    """Add a flag for a scalar or optional type. An omitted flag parses as None."""
    value_type = next(iter(get_args(annotation)), annotation)
    converter = date.fromisoformat if value_type is date else value_type
    type_kwargs = {
        "type": converter,
        "metavar": {str: "TEXT", date: "YYYY-MM-DD"}.get(value_type, "N"),
    }
    group.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        help=None if default is None else f"by default {default}".replace("%", "%%"),
        **({"action": BooleanOptionalAction} if value_type is bool else type_kwargs),
    )


def _get_provided_args(
    args: Namespace, names: Iterable[str], prefix: str = ""
) -> dict[str, Any]:
    values = {name: getattr(args, prefix + name) for name in names}
    return {name: value for name, value in values.items() if value is not None}
