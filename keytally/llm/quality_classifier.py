"""Document quality scoring using gradient-boosted trees over document-level text features.

The model is trained on a bounded sample of labelled documents. Scoring requires no shuffle: the
model is only a few kilobytes and is serialized in the task closure.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from keytally.llm.arrays import list_array, offsets_to_row_indices
from keytally.llm.batches import (
    Columns,
    iter_chunk_slices,
    map_batches,
    iter_text_chunks,
    select_texts,
    sanitized_text,
)
from keytally.llm.boosting import GradientBooster, TreeEnsemble
from keytally.llm.text_statistics import (
    count_character_classes,
    count_lines,
    row_sums,
    count_occurrences_in_row,
    count_repeated_ngram_words,
)
from keytally.llm.words import split_words
from keytally.session import register_pickle_by_value

DEFAULT_QUALITY_THRESHOLD = 0.7


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute a feature vector per text: size, character classes, word lengths and repetition."""
    char_counts = count_character_classes(texts)
    words = split_words(texts)
    line_counts, repeated_line_counts = count_lines(texts)
    word_freqs = count_occurrences_in_row(words.hashes, words.offsets)
    row_idx = offsets_to_row_indices(words.offsets)
    max_word_freqs = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(max_word_freqs, row_idx, word_freqs)
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        row_idx[1:] == row_idx[:-1]
    )
    raw_counts = [
        row_sums(words.lengths, words.offsets),
        row_sums(words.lengths <= 3, words.offsets),
        row_sums(words.lengths >= 20, words.offsets),
        np.bincount(row_idx, 1 / word_freqs, len(texts)),
        max_word_freqs,
        np.bincount(row_idx[1:][is_adjacent_repeat], minlength=len(texts)),
        count_repeated_ngram_words(words, 5),
        line_counts,
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            repeated_line_counts / np.maximum(line_counts, 1),
            char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1),
            np.column_stack(raw_counts) / np.maximum(words.counts, 1)[:, None],
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted tree ensemble and the number of labelled documents it was trained on."""

    forest: TreeEnsemble
    n_examples: int

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality. No other column is read."""
        register_pickle_by_value()
        forest = self.forest

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            chunks = iter_chunk_slices(pc.binary_length(texts))
            scores = [
                forest.probabilities(extract_text_features(texts[rows]))
                for rows in chunks
            ]
            return pa.array(np.concatenate([[], *scores]))

        return quality(sanitized_text())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    booster: GradientBooster = GradientBooster(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` on at most ``max_examples`` labelled documents.

    Sampling takes the labels with the smallest id hashes, so it is deterministic across runs.
    Labels other than 0 and 1 are ignored. Examples are deduplicated by id, keeping the lowest label.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            feature_matrix = extract_text_features(chunk["text"])
            features = list_array(
                feature_matrix.ravel(),
                np.arange(len(feature_matrix) + 1) * feature_matrix.shape[1],
            )
            yield {
                "doc_id": chunk["doc_id"],
                "quality": chunk["quality"],
                "features": features,
            }

    sample = (
        labels.select(col("doc_id").cast("bigint"), col("quality").cast("int"))
        .filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .orderBy(xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_examples)
    )
    labelled = select_texts(docs).join(broadcast(sample), "doc_id")
    examples = (
        map_batches(
            labelled, featurize, "doc_id BIGINT, quality INT, features ARRAY<DOUBLE>"
        )
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = pc.list_flatten(examples["features"]).to_numpy()
    feature_matrix = values.reshape(len(examples), len(values) // max(len(examples), 1))
    return QualityModel(
        booster.fit(feature_matrix, examples["quality"].to_numpy()), len(examples)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) per row."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, or all rows if the model had no training examples."""
    return docs.filter(model.score() >= threshold) if model.n_examples else docs
