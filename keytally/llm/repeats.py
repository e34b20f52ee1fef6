"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of ``min_length`` bytes. Identical windows have the same anchor, so the
corpus can be partitioned into many small suffix arrays without missing a match:

1. Documents are hash-partitioned into blocks. Each emits its distinct anchors, a few bytes apiece.
2. Anchors found in only one document are dropped. The rest get a *group* keyed on the anchor's
   first occurrence, so the anchors of a copied passage share a group and it is shuffled intact.
   The more frequent an anchor, the shorter the text range whose anchors share its group.
3. Blocks shuffle the text for those anchors to their groups. Each group builds an enhanced suffix
   array and extracts the maximal repeats from its LCP interval tree.
4. A *hot* anchor, such as one in boilerplate, is salted across many groups. Only the windows that
   are first within their group remain unresolved, and these are repartitioned by content hash.

Hashes are used only for partitioning. Every match is verified by comparing bytes.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from keytally.llm.anchors import MIN_WINDOW_SIZE
from keytally.llm.batches import select_texts
from keytally.llm.repeat_steps import (
    ANCHOR_SCHEMA,
    MATCH_SCHEMA,
    FRAGMENT_SCHEMA,
    OCCURRENCE_SCHEMA,
    DEDUPLICATED_DOC_SCHEMA,
    ROUTE_SCHEMA,
    SPAN_SCHEMA,
    RepeatDetectionSteps,
    remove_spans,
)
from keytally.llm.tables import materialize_step
from keytally.session import register_pickle_by_value, estimate_task_slots
from keytally.storage import scratch_folder


def _partition_corpus(
    docs: DataFrame, min_length: int, block_bytes: int
) -> tuple[RepeatDetectionSteps, GroupedData, GroupedData]:
    """Return the steps sized for the corpus, its documents by block and its fragments by group."""
    if min_length < MIN_WINDOW_SIZE:
        raise ValueError(f"min_length must be at least {MIN_WINDOW_SIZE}")
    register_pickle_by_value()
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), estimate_task_slots(docs.sparkSession)
    )
    steps = RepeatDetectionSteps(
        min_length, n_buckets=math.ceil(n_blocks / 4), n_groups=4 * n_blocks
    )

    blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), n_blocks)).groupBy(
        "block"
    )
    anchors = blocks.applyInArrow(
        lambda block: steps.list_anchors(block), ANCHOR_SCHEMA
    )
    routes = anchors.groupBy("bucket").applyInArrow(
        lambda bucket: steps.route_anchors(bucket), ROUTE_SCHEMA
    )
    fragments = blocks.cogroup(routes.groupBy("block")).applyInArrow(
        lambda block, block_routes: steps.cut_fragments(block, block_routes),
        FRAGMENT_SCHEMA,
    )
    return steps, blocks, fragments.groupBy("group")


def repeat_groups(
    docs: DataFrame, min_length: int = 50, block_bytes: int = 2 << 20
) -> DataFrame:
    """Return every occurrence of the maximal repeats shared by multiple documents.

    Each row has ``repeat_id`` (a content hash), ``n_bytes``, ``doc_id`` and ``offset``. A repeat
    is maximal only within one suffix array's fragments, so a long one may be split into overlapping
    pieces, and one with a hot anchor is reported by each array that contains it at least twice.
    """
    steps, _, groups = _partition_corpus(docs, min_length, block_bytes)
    return groups.applyInArrow(
        lambda group: steps.list_occurrences(group), OCCURRENCE_SCHEMA
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 2 << 20,
    *,
    as_text: bool = False,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a lower ``doc_id``.

    Each row has ``doc_id``, ``n_bytes``, the merged ``removed`` spans and the ``kept`` bytes, which
    may contain partial characters. Matching uses the original input, not the deduplicated output.
    Rows with the same ID are not deduplicated against each other, and null IDs sort last.
    ``block_bytes`` sets the target block size and does not affect the result.

    With ``as_text``, a character is removed only if all its bytes are, and ``kept`` is a string.
    """
    steps, blocks, groups = _partition_corpus(docs, min_length, block_bytes)
    matches = materialize_step(
        groups.applyInArrow(lambda group: steps.find_later_copies(group), MATCH_SCHEMA),
        scratch_folder(docs.sparkSession, "repeats"),
    )
    unresolved = matches.filter("bucket IS NOT NULL").drop("block", "start", "end")
    cross_group_spans = unresolved.groupBy("bucket").applyInArrow(
        lambda bucket: steps.settle_windows(bucket), SPAN_SCHEMA
    )
    spans = (
        matches.filter("bucket IS NULL")
        .select(*cross_group_spans.columns)
        .union(cross_group_spans)
    )
    deduped = blocks.cogroup(spans.groupBy("block")).applyInArrow(
        lambda block, block_spans: remove_spans(
            block, block_spans, whole_characters=as_text
        ),
        DEDUPLICATED_DOC_SCHEMA,
    )
    return (
        deduped.withColumn("kept", col("kept").cast("string")) if as_text else deduped
    )
