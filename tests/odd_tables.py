"""Generate small synthetic versions of the standard tables, consisting mostly of edge cases."""

import random

from keytally.functions.clock import DAY_MS, HOUR_MS
from keytally.plans.checkpoints import OLD_ROOT
from keytally.plans.replay import STOP_MS
from keytally.sources import tables

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MIDNIGHT_MS = STOP_MS + 12 * HOUR_MS
BERLIN_CLOCK_CHANGE_MS = STOP_MS - 11 * HOUR_MS

KEYS = (
    ["hot"] * 5
    + [None] * 4
    + ["", "null", "Hot", "hot ", "a,b)", "café", "café", "x\ny"]
)
VALUES = [None, 0, 1, 1, 2, 3, 7, 10, -20, 30, -1, INT_MIN, INT_MAX]
ARRIVAL_ANCHORS = [
    -DAY_MS,
    0,
    BERLIN_CLOCK_CHANGE_MS,
    STOP_MS,
    STOP_MS + HOUR_MS,
    MIDNIGHT_MS,
]
ARRIVAL_OFFSETS = [
    -10_000,
    -5_001,
    -5_000,
    -1,
    0,
    0,
    1,
    120,
    4_999,
    5_000,
    5_001,
    10_000,
    20_000,
]
DELAYS = [
    0,
    0,
    1,
    4_999,
    5_000,
    10_000,
    10_001,
    HOUR_MS,
    DAY_MS,
    -1,
    -HOUR_MS,
    -400 * DAY_MS,
]
INVALID_EVENT_TIMES = [None, None, 0, -1, -HOUR_MS, -DAY_MS - 1]


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list[tuple]]:
    """Generate rows for every standard table. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    counters = generate_edge_case_records(rng, 200, [*range(1, 20), *VALUES])
    return {
        tables.TICKS: generate_edge_case_records(rng, 400),
        tables.COUNTERS: counters + rng.choices(counters, k=30) + [counters[0]] * 60,
        tables.TICK_LINES: generate_edge_case_lines(rng),
        tables.JOB_RUNS: generate_edge_case_runs(rng),
        tables.CHECKPOINT_META: generate_edge_case_checkpoints(rng),
        tables.STORED_FILES: generate_edge_case_listing(rng),
        tables.RUN_STOPS: generate_edge_case_stops(rng),
    }


def generate_edge_case_records(
    rng: random.Random, count: int, values: list = VALUES
) -> list[tuple]:
    """Generate records with ties, boundary timestamps, late or early arrivals and redeliveries."""
    records = []
    for seq in rng.sample(range(-count, count), count):
        arrival_ms = rng.choice(ARRIVAL_ANCHORS) + rng.choice(ARRIVAL_OFFSETS)
        ts_ms = arrival_ms - rng.choice(DELAYS)
        if rng.random() < 0.15:
            ts_ms = rng.choice(INVALID_EVENT_TIMES)
        record = (seq, rng.choice(KEYS), rng.choice(values), ts_ms, arrival_ms)
        if records and rng.random() < 0.1:
            _, *payload, original_arrival_ms = rng.choice(records)
            record = (
                seq,
                *payload,
                original_arrival_ms + rng.choice([0, HOUR_MS, HOUR_MS + 1]),
            )
        records.append(record)
    return records


def generate_edge_case_lines(rng: random.Random) -> list[tuple]:
    """Generate serialized records and deliberately malformed lines."""
    serialized = [
        "({},{},{})".format(*("null" if field is None else field for field in payload))
        for _, *payload, _ in generate_edge_case_records(rng, 150)
    ]
    edge_cases = [
        "(,1,2)",
        "(a,b,c,007,-0)",
        "(a,-1,999999999999999999)",
        "(a,1,-999999999999999999)",
    ]
    malformed = [
        None,
        "",
        "(",
        ")",
        "()",
        "(,)",
        "(,,)",
        "(1,2)",
        "a,1,2)",
        "(a,1,2",
        " (a,1,2)",
    ]
    malformed += [
        "(a,1,2)\n",
        "(a,+1,2)",
        "(a,1.0,2)",
        "(a, 1,2)",
        "(a,NULL,2)",
        "(a,１,2)",
    ]
    malformed += [
        "(a,2147483648,2)",
        "(a,1,1000000000000000000)",
        "(a,-,2)",
        "(a,1,2))",
    ]
    lines = serialized + serialized[:20] + edge_cases + malformed
    return [
        (line_number, line, rng.choice(ARRIVAL_ANCHORS))
        for line_number, line in enumerate(lines)
    ]


def generate_edge_case_runs(rng: random.Random) -> list[tuple]:
    """Generate runs restored from random checkpoints to cover chains, cycles and dangling references."""
    return [
        (
            run_id,
            rng.choice([None, "sums", "Sums", "ingest", f"job-{run_id}"]),
            0,
            rng.choice([None, None, 5, 6, 5 + HOUR_MS, 6 + HOUR_MS, DAY_MS]),
            rng.choice([None, True, False]),
            None,
            rng.choice([None, *rng.sample(range(170), 4)]),
        )
        for run_id in range(3, 45)
    ]


def generate_edge_case_checkpoints(rng: random.Random) -> list[tuple]:
    """Generate metadata with nulls at every nesting level, duplicate IDs and invalid key group ranges."""

    def make_nullable_list(make_item, max_size=2):
        if rng.random() < 0.1:
            return None
        return [
            None if rng.random() < 0.1 else make_item()
            for _ in range(rng.randint(0, max_size))
        ]

    def make_checkpoint(checkpoint_id, run_id):
        def make_file():
            path = None if rng.random() < 0.1 else _path(run_id * 3 + rng.randrange(5))
            return (
                rng.choice([None, "1.sst"]),
                path,
                rng.choice([None, 0, 10, 10, 2**40]),
            )

        def make_handle():
            kind = rng.choice(
                [None, "incremental", "incremental", "Incremental", "directory"]
            )
            first_group = rng.choice([None, -2, 0, 0, 4])
            last_group = rng.choice([None, -1, 3, 7, 7, 9])
            if rng.random() < 0.05:
                first_group, last_group = INT_MAX - 1, INT_MAX
            directory = rng.choice([None, "file:/local"])
            handle_bytes = rng.choice([None, 0, 5])
            return (
                kind,
                first_group,
                last_group,
                directory,
                handle_bytes,
                make_nullable_list(make_file, 3),
            )

        def make_subtask():
            return (
                rng.choice([None, 0, 1]),
                make_nullable_list(make_handle),
                make_nullable_list(make_file, 1),
            )

        def make_operator():
            operator_id = rng.choice([None, "sum", "sum", "Sum", "source"])
            n_key_groups = rng.choice([None, -1, 4, 8, 8])
            return (
                operator_id,
                rng.choice([None, 1, 2]),
                n_key_groups,
                make_nullable_list(make_subtask, 3),
            )

        return (
            checkpoint_id,
            run_id,
            STOP_MS + rng.randrange(5),
            make_nullable_list(make_operator, 4),
        )

    run_ids = [*range(40), *[7] * 20]
    return [
        make_checkpoint(checkpoint_id, rng.choice(run_ids))
        for checkpoint_id in range(160)
    ]


def generate_edge_case_listing(rng: random.Random) -> list[tuple]:
    """Generate a storage listing that omits some paths and duplicates others with conflicting sizes."""
    sizes = [None, 0, 10, 2**40]
    timestamps = [None, 1, 2]
    return [
        (_path(rng.randrange(140)), rng.choice(sizes), rng.choice(timestamps))
        for _ in range(400)
    ]


def generate_edge_case_stops(rng: random.Random) -> list[tuple]:
    """Generate stop events with tied timestamps, exact one-hour gaps, duplicates and unknown run IDs."""
    timestamps = [5, 6, 5 + HOUR_MS, 6 + HOUR_MS, DAY_MS]
    reasons = [None, "failed", "failed", "Failed", "cancelled"]
    stops = [
        (stop_id, rng.randrange(50), rng.choice(timestamps), rng.choice(reasons))
        for stop_id in range(200)
    ]
    return stops + stops[::9]


def _path(file_id: int) -> str:
    prefixes = [OLD_ROOT[:-1], "hdfs://host", "file://", "file:", ""]
    return f"{prefixes[file_id % len(prefixes)]}/state/a:b/{file_id}"
