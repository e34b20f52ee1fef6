"""Tests for local and banded alignment against reference dynamic programming implementations."""

import random

import numpy as np

from keytally.llm import alignment
from keytally.llm.arrays import lengths_to_offsets


def smith_waterman(query, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for query_token in query:
        prev_row, row = row, [0]
        for j, passage_token in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if query_token == passage_token else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[j] - 1))
        best_score = max(best_score, *row)
    return best_score


def longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for j, right_token in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_token == right_token
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def test_local_alignment_returns_optimal_score_and_matching_span():
    rng = random.Random(0)
    for _ in range(200):
        query = rng.choices(range(4), k=rng.randint(1, 12))
        passages = [rng.choices(range(4), k=rng.randrange(20)) for _ in range(4)]
        flat = np.array(sum(passages, []))
        offsets = lengths_to_offsets([len(p) for p in passages])
        alignments = alignment.compute_local_alignments(np.array(query), flat, offsets)
        for passage, score, start, end in zip(passages, *alignments):
            assert score == smith_waterman(query, passage)
            assert score == smith_waterman(query, passage[start:end])
            assert not score or smith_waterman(query, passage[start + 1 : end]) < score


def test_banded_alignment_is_exact_at_threshold(monkeypatch):
    monkeypatch.setattr(alignment, "_STRIP", 5)
    monkeypatch.setattr(alignment, "_NARROW_BAND", 1)
    rng = random.Random(0)
    for _ in range(400):
        vocabulary = range(rng.choice([2, 30]))
        left = rng.choices(vocabulary, k=rng.randint(1, 40))
        split_pos = rng.randrange(len(left))
        right = (
            rng.choices(vocabulary, k=rng.randrange(4))
            + left[split_pos:]
            + left[: split_pos // 2]
        )
        lcs_length = longest_common_subsequence(left, right)
        assert alignment.has_min_lcs_length(np.array(left), np.array(right), lcs_length)
        assert not alignment.has_min_lcs_length(
            np.array(left), np.array(right), lcs_length + 1
        )
