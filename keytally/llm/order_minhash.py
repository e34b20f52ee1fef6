"""Order MinHash: LSH keys that collide when two texts have the same shingles in the same order.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keytally.llm.alignment import has_min_lcs_length
from keytally.llm.arrays import GOLDEN_RATIO_64, mix64
from keytally.llm.words import count_prior_occurrences, split_words

_CELLS_PER_CHUNK = 1 << 16
_CONSUMED_RANK = np.iinfo(np.uint64).max


def _pop_smallest_ranks(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted column indices of each row's ``count`` smallest ranks.

    The selected ranks are overwritten in place. For a small ``count``, repeated scans are several
    times faster than partitioning the row.
    """
    rows = np.arange(len(ranks))
    columns = np.empty((len(ranks), count), dtype=np.intp)
    for i in range(count):
        columns[:, i] = min_indices = ranks.argmin(axis=1)
        ranks[rows, min_indices] = _CONSUMED_RANK
    columns.sort(axis=1)
    return columns


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    A *shingle* is ``shingle_words`` consecutive lowercased words; a shorter text is a single
    shingle. The *similarity* of two texts is the fraction of the longer text's shingles that an
    alignment matches in order. Near duplicates have a similarity of at least ``threshold``.

    Each text gets ``tables`` keys, each hashed from ``picks`` shingles. With the defaults, long
    texts exactly at the threshold share a key with probability 0.9998.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tables: int = 24
    picks: int = 3

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of shingle hashes in text order, and the offsets of each text."""
        words = split_words(pc.utf8_lower(texts))
        return words.ngrams(self.shingle_words, keep_short=True)

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a row of ``tables`` LSH keys for each text.

        Each shingle is labelled with its number of prior occurrences. Each table ranks the labelled
        shingles pseudorandomly and hashes the ``picks`` lowest-ranked ones in text order.
        """
        labelled = mix64(
            shingles
            + count_prior_occurrences(shingles, offsets).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        multipliers = mix64(
            np.arange(1, self.tables + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ) | np.uint64(1)
        sketches = np.zeros(
            (len(offsets) - 1, self.tables, self.picks), dtype=np.uint64
        )
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            hashes = labelled[start:end]
            num_picks = min(self.picks, end - start)
            step = max(1, _CELLS_PER_CHUNK // len(hashes))
            for table in range(0, self.tables, step):
                min_indices = _pop_smallest_ranks(
                    multipliers[table : table + step, None] * hashes, num_picks
                )
                sketches[row, table : table + step, :num_picks] = hashes[min_indices]
        keys = multipliers
        for i in range(self.picks):
            keys = mix64(keys + sketches[:, :, i])
        return keys

    def needed_matches(
        self, left_length: np.ndarray | int, right_length: int
    ) -> np.ndarray:
        """Return the minimum number of matching shingles for near duplicates of these lengths."""
        max_length = np.maximum(left_length, right_length)
        return np.ceil(self.threshold * max_length - 1e-6).astype(np.int64)

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences are near duplicates."""
        return has_min_lcs_length(
            left, right, int(self.needed_matches(len(left), len(right)))
        )
