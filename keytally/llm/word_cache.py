"""Cache token ids so that each distinct word is tokenized once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keytally.llm.arrays import binary_array, flatten_lists, list_array

# Every lookup rehashes the cached words, so batch a few megabytes at a time to amortize the cost.
LOOKUP_BYTES = 4 << 20


class WordCache:
    """Encodes texts word by word, caching the token ids of each word.

    The cache is cleared once it exceeds ``max_bytes``, which affects performance but not results.
    """

    def __init__(self, max_bytes: int = 24 << 20) -> None:
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        split_offsets: np.ndarray,
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Tokenize each text in the UTF-8 ``data``. Tokens must not cross ``split_offsets``.

        ``encode_words`` returns token id lists for cache misses and must be the same on every call.
        """
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[split_offsets] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        # Dictionary encoding orders values by first appearance, so cached words keep their indices.
        n_cached = len(self._words)
        words = pa.concat_arrays([self._words, binary_array(data, word_offsets)])
        dict_encoded = pc.dictionary_encode(words)
        self._words = dict_encoded.dictionary
        if len(self._words) > n_cached:
            new_ids = encode_words(self._words[n_cached:].cast(pa.string()))
            self._ids = pa.concat_arrays([self._ids, new_ids])

        token_ids, token_offsets = flatten_lists(
            self._ids.take(dict_encoded.indices[n_cached:])
        )
        return list_array(
            token_ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]
        )
