"""Run a corpus operator on a directory of standard tables and write its full output."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keytally.llm import queries
from keytally.llm.near_duplicates import drop_near_duplicates
from keytally.llm.personal_data import find_personal_data, redact_personal_data
from keytally.llm.piece_model import load_piece_model
from keytally.llm.pieces import encode_documents
from keytally.llm.repeats import remove_repeats, repeat_groups
from keytally.llm.tables import DOCUMENTS, resolve_tokenizer_path
from keytally.llm.token_files import write_token_files
from keytally.session import session_builder

Query = Callable[[SparkSession, str], DataFrame]


def _make_document_query(operator: Callable[[DataFrame], DataFrame]) -> Query:
    return lambda spark, data_dir: operator(DOCUMENTS.read(spark, data_dir))


# Commands that need no tokenizer, mapped to their query and output description.
TABLE_COMMANDS: dict[str, tuple[Query, str]] = {
    "score-quality": (
        queries.quality_scores,
        "a score per document, learned from labels",
    ),
    "judge-quality": (
        queries.quality_verdicts,
        "a verdict per document, without labels",
    ),
    "judge-urls": (queries.url_verdicts, "whether each page is allowed or blocked"),
    "find-near-duplicates": (
        queries.near_duplicates,
        "each document's class of near copies",
    ),
    "drop-near-duplicates": (
        _make_document_query(drop_near_duplicates),
        "one document of each class",
    ),
    "find-repeats": (
        _make_document_query(repeat_groups),
        "the occurrences of shared passages",
    ),
    "remove-repeats": (
        _make_document_query(partial(remove_repeats, as_text=True)),
        "each text without the passages that an earlier one has",
    ),
    "find-contamination": (
        queries.benchmark_contamination,
        "which documents copy a test item",
    ),
    "find-personal-data": (
        _make_document_query(find_personal_data),
        "the spans of personal data",
    ),
    "redact": (
        _make_document_query(redact_personal_data),
        "the documents without personal data",
    ),
    "format-chats": (
        queries.formatted_chats,
        "the maximal conversations as training texts",
    ),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(prog="python -m keytally.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, help_text: str) -> ArgumentParser:
        command = commands.add_parser(
            name, help=help_text, description=f"Write {help_text}."
        )
        command.add_argument("--input", required=True, help="folder of standard tables")
        command.add_argument("--output", required=True, help="new folder")
        return command

    for name, (_, help_text) in TABLE_COMMANDS.items():
        add_command(name, help_text)
    encode_parser = add_command("encode-pieces", "each document's SentencePiece ids")
    encode_parser.add_argument(
        "--tokenizer", help=f"by default {queries.PIECE_MODEL} in TOKENIZER_DIR"
    )
    write_parser = add_command(
        "write-token-files", "binary shards of ids for a training loader"
    )
    write_parser.add_argument(
        "--tokenizer", help=f"by default {queries.BYTE_TOKENIZER} in TOKENIZER_DIR"
    )
    write_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    args = build_parser().parse_args(argv)
    builder = session_builder(f"keytally {args.command}").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    if args.command == "write-token-files":
        tokenizer_path = args.tokenizer or resolve_tokenizer_path(
            queries.BYTE_TOKENIZER
        )
        write_token_files(
            DOCUMENTS.read(spark, args.input), args.output, tokenizer_path, args.end_id
        )
    elif args.command == "encode-pieces":
        model = load_piece_model(
            args.tokenizer or resolve_tokenizer_path(queries.PIECE_MODEL)
        )
        encode_documents(DOCUMENTS.read(spark, args.input), model).write.parquet(
            args.output
        )
    else:
        query, _ = TABLE_COMMANDS[args.command]
        query(spark, args.input).write.parquet(args.output)
