"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a session, the documents that the stage before it kept, and the data folder, from
which it reads labels or benchmark items. All but the last return the columns that they were given.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from keytally.llm.decontamination import drop_contaminated
from keytally.llm.near_duplicates import drop_near_duplicates
from keytally.llm.personal_data import redact_personal_data
from keytally.llm.piece_model import load_piece_model
from keytally.llm.pieces import encode_documents
from keytally.llm.quality_classifier import keep_good
from keytally.llm.queries import PIECE_MODEL, fit_default_quality_model
from keytally.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    materialize_step,
    resolve_tokenizer_path,
)
from keytally.session import session_builder
from keytally.storage import (
    ManagedFolders,
    RollingFolders,
    publish_once,
    qualify_path,
    read_text,
    scratch_folder,
    write_text,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the dataset's quality model. Null text is scored as empty."""
    return keep_good(docs, fit_default_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any of the dataset's benchmark items."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars`` if present."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with SentencePiece, returning ``n_tokens``, ``ids`` and ``decoded``."""
    return encode_documents(
        docs, load_piece_model(resolve_tokenizer_path(PIECE_MODEL)), decoded=True
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage, replacing the previous stage's output.
    """
    return _run_stages(
        spark, sf_dir, scratch_folder(spark, "corpus"), RollingFolders(spark, keep=1)
    )


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_folder: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``work_folder`` under the stage name.

    A rerun resumes after the last completed stage, so the input must not change between runs.
    Raises ``ValueError`` if the work folder was created for a different input folder.
    """
    input_path = qualify_path(spark, sf_dir)
    marker_path = f"{work_folder}/_input"
    publish_once(spark, marker_path, partial(write_text, spark, text=input_path))
    if (recorded_input_path := read_text(spark, marker_path)) != input_path:
        raise ValueError(f"{work_folder} holds the work on {recorded_input_path}")
    return _run_stages(spark, sf_dir, work_folder, ManagedFolders(spark))


def _run_stages(
    spark: SparkSession, sf_dir: str, folder: str, results: ManagedFolders
) -> DataFrame:
    def materialize_stage(
        stage: Callable[..., DataFrame], input_docs: DataFrame, path: str
    ) -> None:
        materialize_step(stage(spark, input_docs, sf_dir), path)

    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        results.publish(f"{folder}/{name}", partial(materialize_stage, stage, docs))
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or via ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the table of token ids"
    )
    parser.add_argument(
        "--work", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args()
    spark = (
        session_builder("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    tokens = (
        run_with_checkpoints(spark, args.input, args.work)
        if args.work
        else run(spark, args.input)
    )
    tokens.write.parquet(args.output)


if __name__ == "__main__":
    main()
