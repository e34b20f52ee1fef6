"""Queries that run each corpus operator with default settings on a directory of standard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from keytally.llm.chats import format_chats
from keytally.llm.decontamination import flag_contamination
from keytally.llm.near_duplicates import cluster_near_duplicates
from keytally.llm.personal_data import RECOGNIZERS, find_personal_data
from keytally.llm.piece_model import load_piece_model
from keytally.llm.pieces import encode_documents
from keytally.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from keytally.llm.quality_rules import evaluate_quality_rules, fit_language_profiles
from keytally.llm.repeats import remove_repeats
from keytally.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    resolve_tokenizer_path,
)
from keytally.llm.token_files import read_token_files, write_token_files
from keytally.llm.url_filters import UrlRule, classify_urls, count_title_words
from keytally.storage import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
starts AS (SELECT *, unnest(range(octet_length(bytes) - 49)) AS start FROM texts),
windows AS (SELECT doc_id, start, bytes[start + 1:start + 50] AS bytes FROM starts),
later AS (SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY bytes) < doc_id),
stops AS (
    SELECT doc_id, start, true AS is_removed FROM later
    UNION ALL SELECT doc_id, octet_length(bytes), false FROM texts),
gaps AS (
    SELECT *, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS removed_until
    FROM stops QUALIFY removed_until IS NULL OR removed_until < start),
remainders AS (
    SELECT doc_id, octet_length(bytes) AS n_bytes, count(*) FILTER (is_removed) AS n_spans,
           unhex(string_agg(hex(bytes[coalesce(removed_until, 0) + 1:start]), '' ORDER BY start))
               AS kept
    FROM gaps JOIN texts USING (doc_id) GROUP BY ALL)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
       sha256(kept) AS kept_sha256
FROM remainders
"""


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set used to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the tables in ``data_dir``, excluding the held-out labels."""
    train_labels = LABELS.read(spark, data_dir).filter(~_is_held_out())
    return fit_quality_model(DOCUMENTS.read(spark, data_dir), train_labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return flag_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it is in the holdout set."""
    scored = score_quality(
        DOCUMENTS.read(spark, data_dir), fit_default_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, language profile distances and filter result."""
    docs = DOCUMENTS.read(spark, data_dir)
    return evaluate_quality_rules(docs, fit_language_profiles(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier ones, and hash the remaining bytes."""
    return remove_repeats(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(DOCUMENTS.read(spark, data_dir))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping partial snapshots of longer conversations."""
    return format_chats(CONVERSATIONS.read(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the words in its URL."""
    pages = PAGES.read(spark, data_dir)
    return classify_urls(pages, URL_RULES, count_title_words(pages))


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back and return each document's offset and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    docs = DOCUMENTS.read(spark, data_dir)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's SentencePiece token IDs and their decoded text."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    tokens = encode_documents(
        DOCUMENTS.read(spark, data_dir), model, packed=True, decoded=True
    )
    return tokens.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the high-confidence kinds."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(serialize_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )
