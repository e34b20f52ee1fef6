"""Test the corpus queries on the standard tables against Python references and tokenizer libraries."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from keytally.llm import queries, tables
from keytally.session import scoped_conf
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_personal_data import (
    HIGH_CONFIDENCE_DETECTORS,
    find_high_confidence_spans,
)
from tests.llm.test_quality import BASE_COLUMNS, base_counts
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_token_files import encode_with_reference_tokenizer
from tests.support import (
    assert_same_rows,
    open_tables,
    get_shared_data_dir,
    sorted_rows,
    write_tables,
)

TABLES = [
    tables.DOCUMENTS,
    tables.LABELS,
    tables.BENCHMARK,
    tables.PAGES,
    tables.CONVERSATIONS,
]
QUERIES = [
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.formatted_chats,
    queries.repeated_passages,
    queries.token_file_checksums,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.piece_round_trips,
    queries.personal_data_spans,
]
SPAM_HOST_WORDS = ("casino", "bets", "pills", "ads-", "spam-", "adult-")


def read_table_rows(table, *columns):
    rows = pq.read_table(
        table.path(get_shared_data_dir("sf0.001")), columns=list(columns)
    ).to_pylist()
    return sorted_rows(row.values() for row in rows)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def run_all_queries(spark, data_dir):
    with scoped_conf(spark, tables.SHUFFLE_CLEANUP_CONF), ThreadPoolExecutor(
        max_workers=3
    ) as pool:
        rows = pool.map(lambda query: sorted(query(spark, data_dir).collect()), QUERIES)
        return dict(zip(QUERIES, rows))


@pytest.fixture(scope="module")
def results(spark):
    return run_all_queries(spark, get_shared_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def texts():
    doc_ids, texts = zip(*read_table_rows(tables.DOCUMENTS, "doc_id", "text"))
    assert doc_ids == tuple(range(len(texts)))
    return texts


def test_contamination_flags_all_exact_matches_and_few_other_documents(results, texts):
    benchmark_items = [
        " ".join(text.split()) for (text,) in read_table_rows(tables.BENCHMARK, "text")
    ]
    normalized_docs = enumerate(" ".join(text.split()) for text in texts)
    exact_match_ids = {
        doc_id
        for doc_id, text in normalized_docs
        if any(item in text for item in benchmark_items)
    }
    flagged_ids = {
        row.doc_id
        for row in results[queries.benchmark_contamination]
        if row.contaminated
    }
    assert exact_match_ids <= flagged_ids
    assert 0 < len(flagged_ids) <= 2 * len(exact_match_ids)


def test_token_file_checksums(results, texts):
    id_lists = [
        np.array([*ids, 0], "<u4")
        for ids in encode_with_reference_tokenizer(queries.BYTE_TOKENIZER, texts)
    ]
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = zip(
        range(len(id_lists)), offsets, map(len, id_lists), map(zlib.crc32, id_lists)
    )
    assert results[queries.token_file_checksums] == list(expected)


def test_quality_scores_are_accurate_on_held_out_labels(results):
    rows = results[queries.quality_scores]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    labels = read_table_rows(tables.LABELS, "doc_id", "quality")
    assert (
        np.mean([rows[i].predicted == label for i, label in labels if rows[i].held_out])
        >= 0.9
    )


def test_piece_round_trips(results, texts):
    tokenizer = SentencePieceProcessor(
        tables.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert results[queries.piece_round_trips] == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")),
            sha256(tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in enumerate(
            tokenizer.encode(list(texts), add_bos=True, add_eos=True)
        )
    ]


def test_repeated_passages(results, texts):
    assert results[queries.repeated_passages] == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_remove_repeats(
            list(enumerate(texts)), 50
        )
    ]


def test_repeated_passages_match_reference_sql(spark):
    data_dir = get_shared_data_dir("sf0.01")
    result_df = queries.repeated_passages(spark, data_dir)
    assert_same_rows(result_df, open_tables(data_dir), queries.REPEATED_PASSAGES_SQL)


def test_personal_data_spans(results, texts):
    for row, text in zip(results[queries.personal_data_spans], texts, strict=True):
        spans = find_high_confidence_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_DETECTORS
        )
        assert row.base_sha256 == sha256(serialized_spans.encode())
        assert row.spans.startswith(serialized_spans)


def test_near_duplicates(results, texts):
    cluster_ids = [row.class_id for row in results[queries.near_duplicates]]
    assert cluster_ids == brute_force_clusters(texts)


def test_quality_verdicts_match_reference_counts_and_agree_with_labels(results, texts):
    rows = results[queries.quality_verdicts]
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == [
        *map(base_counts, texts)
    ]
    labels = read_table_rows(tables.LABELS, "doc_id", "quality")
    assert (
        np.mean(
            [rows[i].kept == label for i, label in labels if not rows[i].base_failed]
        )
        > 0.95
    )


def test_formatted_chats_contain_every_turn(results):
    rendered = "".join(row.text for row in results[queries.formatted_chats])
    for role, text in read_table_rows(tables.CONVERSATIONS, "role", "text"):
        assert f"<|im_start|>{role}\n{text}<|im_end|>\n" in rendered


def test_url_verdicts_agree_with_host_when_no_rule_matches(results):
    rows = results[queries.url_verdicts]
    assert [(row.page_id,) for row in rows] == read_table_rows(tables.PAGES, "page_id")
    assert_verdicts_match_hosts(rows)


def test_blocks_all_spam_host_types_and_allows_other_hosts(spark):
    rows = queries.url_verdicts(spark, get_shared_data_dir("sf0.1")).collect()
    assert all(
        any(word in row.host and not row.rule for row in rows)
        for word in SPAM_HOST_WORDS
    )
    assert_verdicts_match_hosts(rows)


def assert_verdicts_match_hosts(rows):
    for row in rows:
        is_spam = any(word in row.host for word in SPAM_HOST_WORDS)
        assert row.rule or row.verdict == ("block" if is_spam else "allow")


def test_all_queries_handle_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, dict.fromkeys(TABLES, []))
    assert run_all_queries(spark, data_dir) == dict.fromkeys(QUERIES, [])
