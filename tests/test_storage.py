"""Tests for atomic folder publishing and the upsert table built on it."""

from pathlib import Path

import pytest

from keytally.sinks.upsert import UpsertTable
from keytally.storage import (
    RollingFolders,
    list_child_names,
    publish_once,
    temporary_folder,
)
from tests.support import create_df, sorted_rows


def write_file(folder):
    Path(folder).mkdir(parents=True)
    Path(folder, "data").write_text("first")


def test_publish_once_is_atomic_and_idempotent(spark, tmp_path):
    def write_then_fail(folder):
        write_file(folder)
        raise OSError("disk full")

    target = str(tmp_path / "table")
    with pytest.raises(OSError, match="disk full"):
        publish_once(spark, target, write_then_fail)
    assert not list(tmp_path.iterdir())

    assert publish_once(spark, target, write_file)
    assert not publish_once(spark, target, write_then_fail)
    assert Path(target, "data").read_text() == "first"


def test_rolling_folders_cleanup_preserves_preexisting_folders(spark, tmp_path):
    write_file(tmp_path / "0")
    folders = RollingFolders(spark, keep=2)
    for number in range(5):
        folders.publish(f"{tmp_path}/{number}", write_file)
    assert list_child_names(spark, str(tmp_path)) == ["0", "3", "4"]


def test_temporary_folder_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir", ""))
        spark.range(1).write.parquet(folder)
        assert list_child_names(spark, folder)
    assert not list_child_names(spark, folder)


@pytest.mark.parametrize("compact_every", [2, 50])
def test_upsert_table_returns_latest_row_per_key(spark, output, compact_every):
    table = UpsertTable(spark, output, ["key"], compact_every)
    upserts = [
        {"a": 1, None: 2},
        {"a": None},
        {None: 3, "b": 4},
        {},
        {"a": 5},
        {"b": 6},
    ]
    expected, history = {}, []
    for version, changes in enumerate(upserts):
        assert table.upsert(
            create_df(spark, changes.items(), "key STRING, total INT"), version
        )
        expected |= changes
        history.append(sorted_rows(expected.items()))
        assert sorted_rows(table.read()) == history[-1]

    assert not table.upsert(
        create_df(spark, [("a", 99)], "key STRING, total INT"), version=5
    )
    assert sorted_rows(table.read()) == history[-1]
    assert sorted_rows(table.read(as_of=2)) == history[2]


def test_upsert_table_rejects_second_writer(spark, output):
    table = UpsertTable(spark, output, ["key"])
    table.claim("first")
    table.claim("first")
    with pytest.raises(ValueError, match="another checkpoint"):
        table.claim("second")


def test_large_listing_returns_all_non_hidden_names_verbatim(spark, tmp_path):
    names = [
        *(f"batch={number}" for number in range(3_000)),
        "a, b",
        "50%25",
        "é [x]",
        "2\nlines",
    ]
    for name in [*names, "_hidden", ".hidden"]:
        (tmp_path / name).mkdir()
    assert list_child_names(spark, str(tmp_path)) == sorted(names)
    assert list_child_names(spark, f"{tmp_path}/a, b") == []
