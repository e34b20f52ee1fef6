"""Unsupervised quality filters based on text statistics and distance from a language profile.

The first pass fits a reference profile for each language over the whole corpus. The second pass
needs no shuffle and compares each document's character classes and common words to the nearest
profile by Jensen-Shannon distance, which ranges from 0 (identical histograms) to 1 (disjoint).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    lit,
    percentile,
    row_number,
    sort_array,
    when,
)

from keytally.llm.arrays import offsets_to_row_indices
from keytally.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    iter_text_chunks,
    sanitized_text,
)
from keytally.llm.tables import materialize_step
from keytally.llm.text_statistics import (
    CHARACTER_CLASSES,
    count_character_classes,
    count_lines,
    count_repeated_ngram_words,
)
from keytally.llm.words import Words, split_normalized_words, split_words
from keytally.storage import temporary_folder

# A histogram row's ``kind`` is a character class index, or this sentinel for word counts.
_WORD_CLASS_ID = -1
_SHARE_BINS = 1000
_WORD_COUNT_BATCH_SIZE = 1 << 22

_QUALITY_RESULT_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, nearest_lang STRING, char_distance DOUBLE,
    word_distance DOUBLE"""


@dataclass(frozen=True)
class LanguageProfile:
    """Reference character class and word distributions for a language.

    ``word_shares`` has one more entry than ``words``, which covers all out-of-vocabulary words.
    """

    lang: str | None
    class_shares: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum distance between a histogram of ``n`` observations and its reference profile.

    Samples smaller than ``min_length`` are skipped. Otherwise the squared distance may be up to
    ``distance**2 + noise / n``, which allows for sampling noise in short documents.
    """

    distance: float
    noise: float
    min_length: int

    def exceeded(self, distances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of documents that meet ``min_length`` and exceed the threshold."""
        max_squared_distance = self.distance**2 + self.noise / np.maximum(lengths, 1)
        return (lengths >= self.min_length) & (distances**2 > max_squared_distance)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules (length, repetition) and the character and word distances."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    characters: DistanceThreshold = DistanceThreshold(
        distance=0.15, noise=14.0, min_length=100
    )
    words: DistanceThreshold = DistanceThreshold(distance=0.3, noise=8.0, min_length=50)


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Normalize each row of ``counts`` and return its distance from ``expected``."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _compute_language_histograms(docs: DataFrame, min_words: int) -> DataFrame:
    """Count word occurrences and documents per character class share bin, by language."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffers: dict[tuple[str | None, int], list[np.ndarray]] = {}

        def flush() -> Iterator[Columns]:
            while buffers:
                (lang, kind), parts = buffers.popitem()
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                langs = pa.repeat(pa.scalar(lang, pa.string()), len(keys))
                yield {
                    "lang": langs,
                    "kind": np.full(len(keys), kind),
                    "key": keys,
                    "uses": counts,
                }

        n_buffered = 0
        for chunk in iter_text_chunks(batches):
            words = split_normalized_words(chunk["text"])
            char_counts = count_character_classes(chunk["text"])
            scaled_shares = (
                char_counts
                * _SHARE_BINS
                / np.maximum(char_counts.sum(axis=1), 1)[:, None]
            )
            langs = pc.dictionary_encode(chunk["lang"], null_encoding="encode")
            for lang_idx, lang in enumerate(langs.dictionary.to_pylist()):
                mask = (langs.indices.to_numpy() == lang_idx) & (
                    words.counts >= min_words
                )
                hashes = words.hashes[np.repeat(mask, words.counts)].view(np.int64)
                share_bins = np.rint(scaled_shares[mask]).astype(np.int64).T
                for kind, keys in ((_WORD_CLASS_ID, hashes), *enumerate(share_bins)):
                    buffers.setdefault((lang, kind), []).append(keys)
            n_buffered += len(words.hashes)
            if n_buffered > _WORD_COUNT_BATCH_SIZE:
                n_buffered = 0
                yield from flush()
        yield from flush()

    lang = col("lang") if "lang" in docs.columns else lit(None)
    texts = docs.select(
        lang.cast("string").alias("lang"), sanitized_text().alias("text")
    )
    partial_counts = map_batches(
        texts, count_partition, "lang STRING, kind INT, key BIGINT, uses BIGINT"
    )
    return partial_counts.groupBy("lang", "kind", "key").agg(
        F.sum("uses").alias("uses")
    )


def fit_language_profiles(
    docs: DataFrame,
    n_top_words: int = 24,
    min_words: int = 20,
    min_documents: int = 5,
    max_languages: int = 1000,
) -> list[LanguageProfile]:
    """Fit a profile per ``lang`` with at least ``min_documents`` of ``min_words`` or more words.

    Class shares are medians across documents, so low-quality outliers do not skew the profile.
    Documents with a null language get a profile only if no other language has one. Raises
    ValueError above ``max_languages``, which suggests that the column does not hold languages.
    """
    is_word = col("kind") == _WORD_CLASS_ID
    is_first_class = col("kind") == 0
    frequency_window = Window.partitionBy("lang").orderBy(desc("uses"), "key")
    medians = (
        percentile(when(col("kind") == kind, col("key")), 0.5, col("uses"))
        for kind in range(len(CHARACTER_CLASSES))
    )
    with temporary_folder(docs.sparkSession, "references") as temp_dir:
        histograms = materialize_step(
            _compute_language_histograms(docs, min_words), temp_dir
        )
        language_stats = histograms.groupBy("lang").agg(
            F.sum(when(is_first_class, col("uses"))).alias("n_documents"),
            F.sum(when(is_word, col("uses"))).alias("n_words"),
            array(*medians).alias("medians"),
        )
        top_words = (
            histograms.filter(is_word)
            .withColumn("rank", row_number().over(frequency_window))
            .filter(col("rank") <= n_top_words)
            .groupBy(col("lang").alias("language"))
            .agg(sort_array(collect_list(array("key", "uses"))).alias("common"))
        )
        profile_rows = (
            language_stats.filter(col("n_documents") >= min_documents)
            .join(top_words, col("lang").eqNullSafe(col("language")))
            .orderBy("lang")
            .head(max_languages + 1)
        )
    if len(profile_rows) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    profiles = []
    for row in [row for row in profile_rows if row.lang is not None] or profile_rows:
        words, counts = np.array(row.common, dtype=np.int64).T
        word_shares = np.append(counts, row.n_words - counts.sum()) / row.n_words
        class_shares = np.array(row.medians) / max(sum(row.medians), 1)
        profiles.append(
            LanguageProfile(row.lang, class_shares, words.copy(), word_shares)
        )
    return profiles


def _compute_word_distances(
    words: Words, references: list[LanguageProfile]
) -> np.ndarray:
    """Return word distribution distances, with one row per profile and one column per text."""
    vocabulary = np.unique(np.concatenate([profile.words for profile in references]))
    matches = pc.index_in(pa.array(words.hashes.view(np.int64)), pa.array(vocabulary))
    in_vocab = matches.is_valid().to_numpy(zero_copy_only=False)
    text_idx = offsets_to_row_indices(words.offsets)[in_vocab]
    word_idx = matches.drop_null().to_numpy()
    distances = []
    for profile in references:
        n_bins = len(profile.word_shares)
        word_to_bin = np.full(len(vocabulary), n_bins - 1)
        word_to_bin[np.searchsorted(vocabulary, profile.words)] = np.arange(n_bins - 1)
        flat_idx = text_idx * n_bins + word_to_bin[word_idx]
        counts = np.bincount(flat_idx, minlength=len(words.counts) * n_bins).reshape(
            -1, n_bins
        )
        counts[:, -1] += words.counts - counts.sum(axis=1)
        distances.append(jensen_shannon_distance(counts, profile.word_shares))
    return np.array(distances)


def _compare_to_profiles(
    texts: pa.Array,
    char_counts: np.ndarray,
    references: list[LanguageProfile],
    rules: QualityRules,
) -> tuple[np.ndarray, Columns]:
    """Return an outlier mask and distances from each text's nearest profile by word distance."""
    if not references:
        columns = ("nearest_lang", "char_distance", "word_distance")
        return np.zeros(len(texts), dtype=bool), dict.fromkeys(
            columns, [None] * len(texts)
        )
    words = split_normalized_words(texts)
    n_chars = char_counts.sum(axis=1)
    distances = _compute_word_distances(words, references)
    nearest = distances.argmin(axis=0)
    word_distances = distances.min(axis=0)
    char_distances = jensen_shannon_distance(
        char_counts, np.array([p.class_shares for p in references])[nearest]
    )
    langs = pa.array([profile.lang for profile in references], pa.string())
    is_char_outlier = rules.characters.exceeded(char_distances, n_chars)
    return is_char_outlier | rules.words.exceeded(word_distances, words.counts), {
        "nearest_lang": langs.take(pa.array(nearest, mask=words.counts == 0)),
        "char_distance": pa.array(char_distances, mask=n_chars == 0),
        "word_distance": pa.array(word_distances, mask=words.counts == 0),
    }


def evaluate_quality_rules(
    docs: DataFrame,
    references: list[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute text statistics, profile distances and the filter result for each document.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts the words in n-grams repeated within the text.
    ``base_failed`` flags texts that are too short (including null and empty) or too repetitive.
    ``kept`` is true for the rest unless a distance exceeds its threshold. Distances are null when
    there is nothing to compare. If ``references`` is empty, only the base rules apply.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        words = split_words(texts)
        char_counts = count_character_classes(texts)
        counts_by_class = dict(zip(CHARACTER_CLASSES, char_counts.T))
        n_repeated = count_repeated_ngram_words(words, rules.repeat_window)
        too_repetitive = 100 * n_repeated > rules.max_repeat_percent * words.counts
        base_failed = (words.counts < rules.min_words) | too_repetitive
        is_outlier, distances = _compare_to_profiles(
            texts, char_counts, references, rules
        )
        return {
            "n_words": words.counts,
            "word_chars": char_counts.sum(axis=1)
            - counts_by_class["space"]
            - counts_by_class["newline"],
            "n_symbols": counts_by_class["symbol"],
            "n_dup_lines": count_lines(texts)[1],
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_outlier,
            **distances,
        }

    return map_texts(docs, evaluate_batch, _QUALITY_RESULT_SCHEMA)
