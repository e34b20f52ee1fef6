"""Convert logged conversations into training texts.

Logs often contain several snapshots of a chat, one per reply. A rolling hash over the turns
identifies snapshots that are a prefix of a longer conversation, and an anti-join drops them.

Turns are numbered and hashed with running aggregates, and rendered in *parts* of bounded turn
count, so even a heavily skewed conversation is spread across tasks, regardless of its turn numbers.
Text is only shuffled in the final rendering step.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from keytally.llm.batches import sanitized_text
from keytally.llm.tables import materialize_step
from keytally.operators.running import (
    RunningAggregate,
    add_running_aggregates,
    sum_so_far,
)
from keytally.storage import scratch_folder, temporary_folder

_MAX_TURN = 2**63 - 1

# Two independent hashes of a turn's role and text, also used to break ties on turn number.
_HASH_COLS = ("first_hash", "second_hash")
_TURN_ORDER_COLS = ("turn", *_HASH_COLS)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, content: Column) -> Column:
        """Escape template markers in ``content`` by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            content = replace(content, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return content


def _hash_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        sanitized_text().alias("text"),
    )
    return turns.withColumns(
        {name: xxhash64(lit(name), "role", "text") for name in _HASH_COLS}
    )


def _rolling_hash(hash_col: str) -> RunningAggregate:
    """Build a running XOR of the turn hashes, each salted with its position."""
    return RunningAggregate(
        xxhash64("position", hash_col),
        fold=bit_xor,
        summarise=lambda value, _: bit_xor(value),
        includes_own_row=True,
    )


def _materialize_prefixes(conversations: DataFrame, output_dir: str) -> DataFrame:
    """Materialize each distinct turn's ``prefix``: its 1-based position and two rolling hashes."""
    rolling_hashes = {f"rolling_{name}": _rolling_hash(name) for name in _HASH_COLS}
    distinct_turns = (
        _hash_turns(conversations).select("conv_id", *_TURN_ORDER_COLS).distinct()
    )
    with temporary_folder(conversations.sparkSession, "chat-turns") as temp_dir:
        hashed_turns = add_running_aggregates(
            materialize_step(distinct_turns, f"{temp_dir}/distinct"),
            _TURN_ORDER_COLS,
            {"position": sum_so_far(lit(1))},
            rolling_hashes,
            by=["conv_id"],
            keep=lambda df: materialize_step(df, f"{temp_dir}/numbered"),
        )
        prefix = struct("position", *rolling_hashes).alias("prefix")
        return materialize_step(
            hashed_turns.select("conv_id", *_TURN_ORDER_COLS, prefix), output_dir
        )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    distinct_conversations = (
        prefixes.groupBy("conv_id")
        .agg(F.max("prefix").alias("prefix"))
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    # If more conversations share a prefix than end at it, at least one of them extends it.
    shared_prefixes = (
        prefixes.groupBy(col("prefix").alias("reached")).count().filter("count > 1")
    )
    is_extended = (col("prefix") == col("reached")) & (col("count") > col("n_copies"))
    return distinct_conversations.join(shared_prefixes, is_extended, "left_anti").drop(
        "prefix"
    )


def find_maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Identical conversations are deduplicated, keeping the smallest id. Turns are compared by role
    and text, in turn order; see ``format_chats`` for nulls, ties and duplicate rows.
    """
    return _filter_maximal(
        _materialize_prefixes(
            conversations, scratch_folder(conversations.sparkSession, "chats")
        )
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
) -> DataFrame:
    """Render the maximal conversations in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has ``conv_id``, ``part``, ``n_copies``, ``n_turns``, ``text`` and
    ``trained_spans``: the half-open code point spans of the trained role's turns, covering the text
    and the end marker. Every part except the last has ``part_turns`` turns, so most conversations
    have a single part.

    Duplicate rows and rows with a null ``conv_id`` are dropped. A null role becomes ``unknown`` and
    a null text becomes empty. Null turn numbers sort last, and ties on turn number are broken by
    hash.
    """
    scratch_dir = scratch_folder(conversations.sparkSession, "chats")
    prefixes = _materialize_prefixes(conversations, f"{scratch_dir}/prefixes")
    part = expr(f"(prefix.position - 1) div {part_turns}").alias("part")
    part_lookup = prefixes.select("conv_id", *_TURN_ORDER_COLS, part)
    parts = (
        part_lookup.select("conv_id", "part")
        .distinct()
        .join(_filter_maximal(prefixes), "conv_id")
    )
    # Materialize so Spark knows the size and can broadcast a small lookup without shuffling text.
    overflow = materialize_step(
        part_lookup.filter("part > 0"), f"{scratch_dir}/overflow"
    )
    turns = (
        _hash_turns(conversations)
        .join(overflow, ["conv_id", *_TURN_ORDER_COLS], "left")
        .fillna({"part": 0})
    )
    turns = turns.join(parts, ["conv_id", "part"]).distinct()

    header = concat(lit(template.start), template.defused(col("role")), lit("\n"))
    turn_text = concat(header, template.defused(col("text")), lit(f"{template.end}\n"))
    part_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_ORDER_COLS)
    end = F.sum(length(turn_text)).over(part_window)
    span = struct(
        (end - length(turn_text) + length(header)).alias("start"),
        (end - 1).alias("end"),
    )
    rendered_turns = turns.withColumns(
        {
            "placed": struct(end.alias("end"), turn_text.alias("piece")),
            "span": when(col("role") == template.trained_role, span),
        }
    )
    return rendered_turns.groupBy("conv_id", "part", "n_copies").agg(
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list("placed"))["piece"], "").alias("text"),
        sort_array(collect_list("span")).alias("trained_spans"),
    )
