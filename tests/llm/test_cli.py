"""Tests for the corpus CLI commands."""

import pytest

from keytally.llm.cli import main
from keytally.llm.tables import DOCUMENTS
from keytally.llm.token_files import read_token_files
from tests.support import sorted_rows, read_table_rows, write_tables

PASSAGE = "a passage that is long enough to count as a repeat of itself"


@pytest.fixture
def run(tmp_path):
    rows = [
        (1, PASSAGE, None, None, None),
        (2, f"{PASSAGE}, and more", None, None, None),
    ]
    data_dir = write_tables(tmp_path, {DOCUMENTS: rows})
    return lambda *args: main(
        [*args, "--input", data_dir, "--output", f"{tmp_path}/result"]
    )


def test_remove_repeats_outputs_deduplicated_plain_text(run, tmp_path):
    run("remove-repeats")
    assert read_table_rows(tmp_path, "result", "doc_id", "kept") == [
        (1, PASSAGE),
        (2, ", and more"),
    ]


def test_encode_pieces_adds_bos_and_eos_ids(run, tmp_path):
    run("encode-pieces")
    assert [
        (ids[0], ids[-1]) for (ids,) in read_table_rows(tmp_path, "result", "ids")
    ] == [(1, 2)] * 2


def test_write_token_files_appends_given_eos_id_to_each_document(spark, run, tmp_path):
    run("write-token-files", "--end-id", "50256")
    rows = sorted_rows(read_token_files(spark, f"{tmp_path}/result"), "doc_id", "ids")
    assert [(doc_id, ids[-1]) for doc_id, ids in rows] == [(1, 50256), (2, 50256)]
