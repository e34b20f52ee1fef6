"""Encode text arrays with the ``tokenizers`` library, caching words to avoid repeated work."""

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from keytally.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from keytally.llm.word_cache import WordCache

# Bytes that can start a whitespace character: ASCII up to the space, and four UTF-8 lead bytes.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Return whether the tokenizer can safely encode text word by word.

    Tokens must map exactly to the input bytes, and a space followed by a non-whitespace character
    must always start a new token.
    """
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    return (
        spec.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~_MAY_BEGIN_SPACE[data[spaces + 1]]]


class TextEncoder:
    """Encodes texts as lists of token IDs, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_lengths = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._cache = WordCache()

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text in full. Works with any tokenizer."""
        batches = []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            strings = texts[start : start + _STRINGS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            batches.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(batches)

    def by_words(self, texts: pa.Array) -> pa.Array:
        """Encode texts using the word cache. Matches ``whole`` if ``splits_at_spaces`` is true."""
        data, offsets = flatten_bytes(texts)
        return self._cache.encode(data, offsets, _find_word_starts(data), self._words)

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words, then split the IDs back into words by token length.

        The library is twice as fast on concatenated words as on individual ones.
        """
        data, offsets = flatten_bytes(words)
        can_concat = np.isin(offsets[:-1], _find_word_starts(data)) & (
            np.diff(offsets) > 1
        )
        can_concat[::_WORDS_PER_STRING] = False
        concatenated = binary_array(data, offsets[np.append(~can_concat, True)]).view(
            pa.string()
        )
        ids, _ = flatten_lists(self.whole(concatenated))
        token_offsets = lengths_to_offsets(self._token_lengths[ids].astype(np.int64))
        return list_array(ids, np.searchsorted(token_offsets, offsets))
