"""Test suffix-array deduplication against a brute-force sliding-window search."""

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from keytally.llm.anchors import find_anchor_runs
from keytally.llm.arrays import span_coverage_mask, flatten_bytes
from keytally.llm.repeats import remove_repeats, repeat_groups
from keytally.llm.suffix_array import build_repeat_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import sorted_rows


def removal_masks(rows, length):
    first_doc_by_window = {}
    for doc_id, data in sorted(rows):
        for pos in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[pos : pos + length], doc_id)
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if first_doc_by_window[data[pos : pos + length]] < doc_id:
                mask[pos : pos + length] = b"\1" * length
        yield bytes(mask)


def brute_force_remove_repeats(rows, length):
    encoded = [(2**63 if i is None else i, (text or "").encode()) for i, text in rows]
    for (doc_id, _), (_, data), mask in zip(
        rows, encoded, removal_masks(encoded, length)
    ):
        retained_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\1+", mask)
        ], retained_bytes


def random_rows(seed):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"ab\0\xff"])
    return [
        (rng.randrange(4), bytes(rng.choices(alphabet, k=rng.randrange(30))))
        for _ in range(rng.randrange(1, 7))
    ]


def make_repeat_tree(rows, length):
    data, offsets = flatten_bytes(pa.array([text for _, text in rows], pa.binary()))
    return data, build_repeat_tree(
        data, offsets, np.array([doc_id for doc_id, _ in rows]), length
    )


@pytest.mark.parametrize("length", [1, 3, 6, 11])
def test_later_occurrences_cover_exactly_the_repeated_windows(length):
    for seed in range(150):
        rows = random_rows(seed)
        data, tree = make_repeat_tree(rows, length)
        mask = span_coverage_mask(len(data), *tree.later_occurrences())
        assert mask.tobytes() == b"".join(removal_masks(rows, length)), rows


def test_groups_contain_all_occurrences_of_maximal_repeats():
    for seed in range(100):
        rows, occurrences_by_substring, base_offset = random_rows(seed), {}, 0
        for row_index, (doc_id, text) in enumerate(rows):
            padded = [("start", row_index), *text, ("end", row_index)]
            for start in range(len(text)):
                for end in range(start + 3, len(text) + 1):
                    occurrence = (
                        base_offset + start,
                        doc_id,
                        padded[start],
                        padded[end + 1],
                    )
                    occurrences_by_substring.setdefault(text[start:end], []).append(
                        occurrence
                    )
            base_offset += len(text)
        expected = [
            (len(substring), [occurrence[0] for occurrence in occurrences])
            for substring, occurrences in occurrences_by_substring.items()
            if all(len(set(values)) > 1 for values in zip(*occurrences))
        ]
        lengths, positions, offsets = make_repeat_tree(rows, 3)[1].groups()
        groups = [sorted(positions[start:end]) for start, end in pairwise(offsets)]
        assert sorted(zip(lengths, groups)) == sorted(expected), rows


def test_anchors_cover_all_windows_and_match_for_identical_windows():
    rng = random.Random(0)
    passage = generate_text(rng, 9_000)
    texts = [passage, "short", apply_random_edits(rng, passage, 300), "x" * 50]
    data, offsets = flatten_bytes(pa.array(texts))
    anchor_by_window, positions = {}, []
    for anchor, start, count in zip(*find_anchor_runs(data, offsets, 50)):
        for pos in range(start, start + count):
            positions.append(pos)
            assert (
                anchor_by_window.setdefault(data[pos : pos + 50].tobytes(), anchor)
                == anchor
            )
    assert positions == [
        pos for start, end in pairwise(offsets) for pos in range(start, end - 49)
    ]


@pytest.mark.parametrize("length, block_bytes", [(50, 20_000), (12, 1 << 21)])
def test_remove_repeats_matches_brute_force(spark, length, block_bytes):
    rng = random.Random(length)
    boilerplate = generate_text(rng, 20)
    original = generate_text(rng, 80)
    texts = [
        *(
            f"{generate_text(rng, 2)} {boilerplate} {generate_text(rng, 2)}"
            for _ in range(600)
        ),
        *(apply_random_edits(rng, original, edits % 4) for edits in range(200)),
        *(text and text * 9 for text in EDGE_CASE_TEXTS * 2),
        *("ab" * 20_000, "ba" * 30, "y" * 49, "y" * 49, "z" * 50, "z" * 50),
    ]
    rng.shuffle(texts)
    passage = generate_text(rng, 30)
    rows = [
        *enumerate(texts, -5),
        (2_000, passage * 2),
        (2_000, passage * 2),
        (None, passage),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows), length, block_bytes)
    assert sorted_rows(result_df) == sorted_rows(
        brute_force_remove_repeats(rows, length)
    )


def test_handles_skew_from_passage_in_most_documents(spark):
    rng = random.Random(0)
    boilerplate = generate_text(rng, 9)[:45]
    rows = [
        (i, f"{generate_text(rng, 1)} {boilerplate} {generate_text(rng, 1)}")
        for i in range(20_000)
    ]
    result_df = remove_repeats(make_documents_df(spark, rows), block_bytes=100_000)
    assert sorted_rows(result_df) == sorted_rows(brute_force_remove_repeats(rows, 50))


def test_handles_skew_from_long_periodic_texts(spark):
    rows = [
        (1, "word " * 120_000),
        (2, f"X{'word ' * 240_000}Y"),
        (3, "other " * 500_000),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "removed", "length(kept)"
    )
    assert sorted_rows(result_df) == [
        (1, [], 600_000),
        (2, [(1, 1_200_001)], 2),
        (3, [], 3_000_000),
    ]


def test_shared_passage_forms_one_group_with_all_occurrences(spark):
    passage = generate_text(random.Random(1), 40)
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D"),
        (3, f"EEE{passage}F"),
        (4, "other"),
    ]
    groups_df = repeat_groups(make_documents_df(spark, rows))
    assert groups_df.select("repeat_id", "n_bytes").distinct().collect()[0][1] == len(
        passage
    )
    assert sorted_rows(groups_df, "doc_id", "offset") == [(1, 1), (2, 2), (3, 3)]


def test_as_text_does_not_split_multibyte_characters(spark):
    passage = generate_text(random.Random(2), 20)
    # In UTF-8, é shares its last byte with © and its first byte with è.
    rows = [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, None), (4, passage)]
    result_df = remove_repeats(make_documents_df(spark, rows), as_text=True)
    assert sorted_rows(result_df, "doc_id", "kept") == [
        rows[0],
        (2, "©è"),
        (3, ""),
        (4, ""),
    ]


def test_empty_table_has_no_repeats(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
