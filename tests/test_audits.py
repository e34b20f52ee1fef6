"""Tests for the checkpoint audits, using a small history with hand-computed expected results.

Run 1 takes checkpoints 1 to 3 and ends. Run 2 restores from checkpoint 2 with different operators,
takes checkpoints 4 and 5 in the same millisecond, and then takes an unreadable one. In storage,
file D is truncated and file F is missing.
"""

import pytest

from keytally.functions.clock import HOUR_MS
from keytally.jobs.loads import relocate_checkpoints
from keytally.plans import checkpoints
from keytally.sources.tables import CHECKPOINT_META, JOB_RUNS, RUN_STOPS, STORED_FILES
from tests.support import sorted_rows, read_table_rows, write_tables


def make_file_handle(name, size):
    return "state", name and f"/old/{name}", size


def keyed(
    subtask_index,
    first_key_group,
    last_key_group,
    own_bytes,
    files,
    kind="incremental",
    operator_files=None,
):
    return (
        subtask_index,
        [(kind, first_key_group, last_key_group, None, own_bytes, files)],
        operator_files,
    )


A = make_file_handle("A", 10)
B = make_file_handle("B", 20)
INLINE = make_file_handle(None, 4)
OPERATORS = {
    1: [
        (
            "sum",
            2,
            4,
            [keyed(0, 0, 1, 1, [A, A]), keyed(1, 2, 3, None, None, "full", [INLINE])],
        )
    ],
    2: [
        ("sum", 2, 4, [keyed(0, 0, 2, 0, [A, B]), keyed(1, 2, 5, 0, [None])]),
        ("source", 1, 4, [(0, None, [make_file_handle("C", 5)])]),
        ("map", 1, 4, None),
    ],
    3: [
        (
            "sum",
            2,
            4,
            [
                keyed(
                    0, 3, 0, 5, [make_file_handle("B", None), make_file_handle("D", 40)]
                ),
                None,
            ],
        )
    ],
    4: [
        ("sum", 3, 4, [keyed(0, 0, 3, 0, [B])]),
        ("sum", 1, 4, [keyed(1, None, 3, 7, [make_file_handle("E", 3)], "full")]),
        (None, 1, None, None),
        ("sink", 1, 4, []),
        None,
    ],
    5: [("sum", 3, 4, [keyed(0, 0, 3, 0, [B, make_file_handle("F", 60)])])],
    6: None,
}
CHECKPOINT_ROWS = [
    (1, 1, 1_000),
    (2, 1, 2_000),
    (3, 1, 3_000),
    (4, 2, 8_000),
    (5, 2, 8_000),
    (6, 2, 9_000),
]
STORED_FILE_ROWS = [
    ("A", 10, 1),
    ("A", 10, 1),
    ("B", 20, 2),
    ("B", 7, 3),
    ("C", None, 4),
    ("D", 39, 5),
]
STORED_FILE_ROWS += [("D", 2, 6), ("E", 3, 6), ("X", 1, None)]
STOPS = [
    (1, 1, 0, "failed"),
    (1, 1, 0, "failed"),
    (2, 1, 5_000, "failed"),
    (3, 4, 1, "failed"),
]
STOPS += [
    (4, 2, HOUR_MS, "failed"),
    (5, 2, HOUR_MS + 5_001, "failed"),
    (6, 2, 9_000, "cancelled"),
]
STOPS += [
    (7, 3, 9, "failed"),
    (8, 3, 9, "failed"),
    (9, 3, 9, None),
    (10, 99, 9, "failed"),
]

TABLES = {
    CHECKPOINT_META: [
        (*checkpoint, OPERATORS[checkpoint[0]]) for checkpoint in CHECKPOINT_ROWS
    ],
    STORED_FILES: [(f"/old/{name}", *rest) for name, *rest in STORED_FILE_ROWS],
    RUN_STOPS: STOPS,
    JOB_RUNS: [
        (1, "a", 0, 5_000, False, None, None),
        (2, "a", 7_000, None, True, None, 2),
        (3, "b", 0, 9, None, None, 99),
        (4, None, 0, 1, None, None, None),
    ],
}

EXPECTED = {
    checkpoints.operator_state_sizes: [
        (1, "sum", 2, 21, 4, 25, 21),
        (2, "map", 0, 0, 0, 0, 0),
        (2, "source", 1, 0, 5, 5, 5),
        (2, "sum", 2, 30, 0, 30, 30),
        (3, "sum", 1, 45, 0, 45, 45),
        (4, None, 0, 0, 0, 0, 0),
        (4, "sink", 0, 0, 0, 0, 0),
        (4, "sum", 2, 30, 0, 30, 20),
        (5, "sum", 1, 80, 0, 80, 80),
    ],
    checkpoints.key_group_coverage: [
        (1, "sum", 4, 0, 0, 0, True),
        (2, "sum", 4, 0, 1, 2, False),
        (3, "sum", 4, 4, 0, 0, False),
        (4, "sum", 4, 0, 0, 0, True),
        (5, "sum", 4, 0, 0, 0, True),
    ],
    checkpoints.state_growth_forecast: [(1, 3, 45, pytest.approx(45 + 864_000))],
    checkpoints.shared_file_usage: [
        ("/old/A", 10, 2, 1, 1_000, 2_000),
        ("/old/B", 20, 4, 2, 2_000, 8_000),
        ("/old/D", 40, 1, 1, 3_000, 3_000),
        ("/old/F", 60, 1, 1, 8_000, 8_000),
    ],
    checkpoints.checkpoint_upload_bytes: [
        (1, None, 1, 10, 0, 0),
        (2, 1, 2, 25, 1, 10),
        (3, 2, 1, 40, 1, 0),
        (4, 2, 1, 3, 1, 20),
        (5, 4, 1, 60, 1, 20),
    ],
    checkpoints.orphan_state_files: [
        ("/old/D", "expired", 39, 6),
        ("/old/E", "expired", 3, 6),
        ("/old/X", "unreferenced", 1, None),
    ],
    checkpoints.damaged_state_files: [
        (3, 1, "/old/D", 40, "wrong_size"),
        (5, 2, "/old/F", 60, "missing"),
    ],
    checkpoints.latest_restorable_checkpoint: [
        ("a", 6, 3, 4, 2, 8_000),
        ("b", 0, 0, None, None, None),
    ],
    checkpoints.upgrade_state_match: [
        (2, "map", "removed", 1, None, 0),
        (2, "sink", "added", None, 1, None),
        (2, "source", "state_lost", 1, None, 5),
        (2, "sum", "rescaled", 2, 3, 30),
    ],
    checkpoints.restore_cost_audit: [(2, "a", 1, 2_000, 3_000, 1)],
    checkpoints.failure_rate_audit: [("a", 4, 3, HOUR_MS), ("b", 2, 2, 9)],
}


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("history"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_audit_returns_expected_rows(spark, history, query):
    assert sorted_rows(query(spark, history)) == EXPECTED[query]


def test_relocation_rewrites_only_stored_file_paths(spark, history, output):
    metadata_df = CHECKPOINT_META.read(spark, history)
    stored_files_df = STORED_FILES.read(spark, history)
    relocate_checkpoints(
        metadata_df,
        output,
        stored=stored_files_df,
        old_root="/old/",
        new_root="s3://new/",
    )
    expected = repr(sorted_rows(metadata_df)).replace("/old/", "s3://new/")
    rewritten = repr(sorted_rows(spark.read.parquet(f"{output}/metadata")))
    assert rewritten == expected.replace("s3://new/F", "/old/F")
    copy_list = read_table_rows(output, "copy_list", "old_path", "new_path")
    assert copy_list == [(f"/old/{name}", f"s3://new/{name}") for name in "ABCDE"]
    assert read_table_rows(output, "stranded", "checkpoint_id", "missing_paths") == [
        (5, ["/old/F"])
    ]
