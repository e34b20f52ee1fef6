"""Detect exact and fuzzy matches of benchmark items in training documents.

1. A first pass counts the corpus frequency of the items' words. An n-gram's *rarity* is the sum of
   its words' self-information in bits, so an item stays rare however often it has been copied.
2. Each item's rare n-grams are its *seeds*. A second pass uses a fixed-size Bloom filter to extract
   only the passages around candidate seeds, so the corpus itself is never shuffled.
3. Passages are joined to items on seed, and each pair is scored by word-level Smith-Waterman
   alignment.

The join does not require broadcasting the items, so there is no limit on their number.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from keytally.llm.alignment import MATCH, compute_local_alignments
from keytally.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from keytally.llm.batches import (
    Columns,
    iter_chunk_slices,
    map_batches,
    iter_text_chunks,
    select_texts,
    sanitized_text,
)
from keytally.llm.tables import materialize_step
from keytally.llm.words import split_normalized_words
from keytally.operators.joins import join_on_keys
from keytally.storage import scratch_folder, temporary_folder

# Index widths, in bits, of the word count hash table and the seed Bloom filter.
_WORD_HASH_BITS = 20
_BLOOM_INDEX_BITS = 24
_BLOOM_HASH_SHIFTS = (0, 32)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a passage to a benchmark item. Case and punctuation are ignored.

    A seed is an n-gram of ``seed_words`` words that has a rarity of at least ``rare_bits`` or is in
    the rarer half of the item's n-grams; items shorter than a seed never match. A matching word
    scores 2, and a substitution, insertion or deletion costs 1. A match must score at least as much
    as a verbatim copy of ``min_share`` of the item, or of ``enough_words`` words. Partial matches
    that score less than ``fewest_words`` matching words are ignored as common phrases, so very
    short items must match in full.
    """

    seed_words: int = 3
    rare_bits: float = 24.0
    min_share: float = 0.5
    enough_words: int = 13
    fewest_words: int = 5

    def accepts(self, score: Column, similarity: Column) -> Column:
        """Return whether an alignment qualifies as a match."""
        is_partial_match = (similarity >= self.min_share) & (
            score >= MATCH * self.fewest_words
        )
        return (
            (similarity == 1) | is_partial_match | (score >= MATCH * self.enough_words)
        )


def _hash_to_slots(hashes: np.ndarray, bits: int, shift: int = 0) -> np.ndarray:
    return hashes.view(np.int64) >> shift & (1 << bits) - 1


def _tokenize_items(items: DataFrame) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words = split_normalized_words(chunk["text"])
            hashes = list_array(words.hashes.view(np.int64), words.offsets)
            yield {
                "item_id": chunk["item_id"],
                "text": chunk["text"],
                "item_words": hashes,
            }

    distinct_items = items.select(
        col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    tokenized = map_batches(
        distinct_items,
        tokenize,
        "item_id BIGINT, text STRING, item_words ARRAY<BIGINT>",
    )
    return tokenized.withColumn("item", xxhash64("item_id", "text"))


def _compute_word_rarities(docs: DataFrame, items: DataFrame) -> np.ndarray:
    """Return the self-information of the items' words in the corpus, indexed by hash slot."""
    item_slots = items.select(explode("item_words").alias("word"))
    item_slots = (
        item_slots.select(pmod("word", lit(1 << _WORD_HASH_BITS)))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slot_to_counter = np.full(1 << _WORD_HASH_BITS, len(item_slots), dtype=np.int32)
        slot_to_counter[item_slots] = np.arange(len(item_slots))
        counts = np.zeros(len(item_slots) + 1, dtype=np.int64)
        for chunk in iter_text_chunks(batches):
            slots = _hash_to_slots(
                split_normalized_words(chunk["text"]).hashes, _WORD_HASH_BITS
            )
            counts += np.bincount(slot_to_counter[slots], minlength=len(counts))
        yield {"counter": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_batches(
        select_texts(docs).select("text"), count_words, "counter BIGINT, uses BIGINT"
    )
    counters, sums = partial_counts.groupBy("counter").sum("uses").toArrow().columns
    counts = np.ones(len(item_slots) + 1)
    counts[counters.to_numpy()] += sums.to_numpy()
    rarities = np.zeros(1 << _WORD_HASH_BITS, dtype=np.float32)
    rarities[item_slots] = np.log2(counts.sum() / counts[:-1])
    return rarities


def _extract_seeds(
    items: DataFrame, word_rarities: np.ndarray, rule: ContaminationRule
) -> DataFrame:
    """Return each item's seeds and ``reach``. A match lies within ``2**reach`` words of a seed."""

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words = split_normalized_words(chunk["text"])
            ngrams, offsets = words.ngrams(rule.seed_words)
            item_idx, starts = offsets_to_row_indices(offsets), expand_ranges(
                words.offsets[:-1], np.diff(offsets)
            )
            word_bits = word_rarities[_hash_to_slots(words.hashes, _WORD_HASH_BITS)]
            rarity = sum(word_bits[starts + i] for i in range(rule.seed_words))
            median = rarity[np.lexsort((rarity, item_idx))][
                (offsets[item_idx] + offsets[item_idx + 1]) // 2
            ]
            is_seed = rarity >= np.minimum(median, rule.rare_bits)
            yield {
                "item": chunk["item"].take(item_idx[is_seed]),
                "seed": ngrams[is_seed].view(np.int64),
                "reach": np.ceil(np.log2(2 * words.counts[item_idx[is_seed]])).astype(
                    np.int8
                ),
            }

    return map_batches(
        items.select("item", "text"),
        select_seeds,
        "item BIGINT, seed BIGINT, reach BYTE",
    )


def _find_candidate_passages(
    docs: DataFrame, seeds: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the passages around n-grams that pass the Bloom filter, along with those n-grams.

    Nearby n-grams share a passage of at most three times their search radius. This keeps the cost
    linear rather than quadratic in document length, even if a document contains a whole benchmark.
    """
    probes = (
        pmod(shiftright("seed", shift), 1 << _BLOOM_INDEX_BITS)
        for shift in _BLOOM_HASH_SHIFTS
    )
    entries = seeds.select(
        explode(array(*probes).cast("array<int>")).alias("slot"), "reach"
    )
    slots, log_radii = (
        c.to_numpy() for c in entries.groupBy("slot").max("reach").toArrow().columns
    )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bloom_filter = np.zeros(1 << _BLOOM_INDEX_BITS, dtype=np.int8)
        bloom_filter[slots] = log_radii
        for chunk in iter_text_chunks(batches):
            words = split_normalized_words(chunk["text"])
            ngrams, offsets = words.ngrams(rule.seed_words)
            probe_values = [
                bloom_filter[_hash_to_slots(ngrams, _BLOOM_INDEX_BITS, shift)]
                for shift in _BLOOM_HASH_SHIFTS
            ]
            radius = np.minimum.reduce(probe_values)
            hits = np.flatnonzero(radius)
            doc_idx = np.searchsorted(offsets, hits, side="right") - 1
            positions = hits - offsets[doc_idx]
            radius = 1 << radius[hits].astype(np.int64)
            order = np.lexsort((positions, radius, doc_idx))
            hits = hits[order]
            doc_idx = doc_idx[order]
            positions = positions[order]
            radius = radius[order]
            hit_offsets = find_run_offsets(doc_idx, radius, positions // radius)
            first_hit = hit_offsets[:-1]
            last_hit = hit_offsets[1:] - 1
            doc_idx = doc_idx[first_hit]
            starts = np.maximum(positions - radius, 0)[first_hit]
            ends = np.minimum((positions + radius)[last_hit], words.counts[doc_idx])
            passage_words = words.hashes[
                expand_ranges(words.offsets[doc_idx] + starts, ends - starts)
            ]
            yield {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "first_word": starts,
                "words": list_array(
                    passage_words.view(np.int64), lengths_to_offsets(ends - starts)
                ),
                "grams": list_array(ngrams[hits].view(np.int64), hit_offsets),
            }

    schema = (
        "doc_id BIGINT, first_word BIGINT, words ARRAY<BIGINT>, grams ARRAY<BIGINT>"
    )
    return map_batches(select_texts(docs), extract_passages, schema).withColumn(
        "passage", xxhash64("doc_id", "first_word", "words")
    )


def _align_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Score (passage, item) pairs, vectorizing the alignment over each item's passages."""
    for batch in batches:
        batch = batch.sort_by("item")
        for row_slice in iter_chunk_slices(batch["words"].value_lengths(), 1 << 16):
            for run_start, run_end in pairwise(
                find_run_offsets(batch["item"][row_slice].to_numpy())
            ):
                pairs = batch[row_slice][run_start:run_end]
                item_words = pairs["item_words"][0].values.to_numpy()
                scores, starts, ends = compute_local_alignments(
                    item_words, *flatten_lists(pairs["words"])
                )
                yield {
                    "doc_id": pairs["doc_id"],
                    "item_id": pairs["item_id"],
                    "score": scores,
                    "similarity": scores / (MATCH * len(item_words)),
                    "start_word": pairs["first_word"].to_numpy() + starts,
                    "end_word": pairs["first_word"].to_numpy() + ends,
                }


def _select_best_matches(matches: DataFrame, *group_cols: str) -> DataFrame:
    """Return the match with the highest similarity in each ``group_cols`` group."""
    sort_key = struct("similarity", *matches.drop("similarity", *group_cols).columns)
    return (
        matches.groupBy(*group_cols)
        .agg(F.max(sort_key).alias("best"))
        .select(*group_cols, "best.*")
    )


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per matching (``doc_id``, ``item_id``) pair. ``items`` also needs ``text``.

    Each row has the best alignment's ``similarity`` (1 for a full match), its ``score`` and the
    half-open span from ``start_word`` to ``end_word``. Null and empty texts never match, and
    duplicate rows are counted once.
    """
    spark = docs.sparkSession
    with temporary_folder(spark, "seeds") as temp_dir:
        items = materialize_step(_tokenize_items(items), f"{temp_dir}/items")
        seeds = materialize_step(
            _extract_seeds(items, _compute_word_rarities(docs, items), rule),
            f"{temp_dir}/seeds",
        )
        passages = materialize_step(
            _find_candidate_passages(docs, seeds, rule), f"{temp_dir}/passages"
        )
        hits = passages.select(
            "passage", explode(array_distinct("grams")).alias("seed")
        )
        candidate_pairs = hits.join(seeds, "seed").select("passage", "item").distinct()
        scored_pairs = map_batches(
            candidate_pairs.join(passages.drop("grams"), "passage").join(
                items.drop("text"), "item"
            ),
            _align_passages,
            "doc_id BIGINT, item_id BIGINT, score BIGINT, similarity DOUBLE, "
            "start_word BIGINT, end_word BIGINT",
        )
        matches = scored_pairs.filter(rule.accepts(col("score"), col("similarity")))
        return materialize_step(
            _select_best_matches(matches, "doc_id", "item_id"),
            scratch_folder(spark, "item-copies"),
        )


def flag_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return a ``contaminated`` flag for each row, along with its most similar match, if any.

    Ties go to the larger ``item_id``. Rows with the same id, including null, count as one document.
    """
    best_matches = _select_best_matches(
        find_benchmark_matches(docs, items, rule), "doc_id"
    )
    joined = join_on_keys(docs.select("doc_id"), best_matches, ["doc_id"], "left")
    is_contaminated = col("score").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id", is_contaminated, *best_matches.drop("doc_id").columns
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all input columns."""
    contaminated_ids = (
        find_benchmark_matches(docs, items, rule).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
