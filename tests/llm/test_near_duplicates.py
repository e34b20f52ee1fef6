"""Tests for Order MinHash near-duplicate clustering against brute-force pairwise alignment."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from keytally.llm import near_duplicates
from keytally.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from keytally.llm.order_minhash import OrderMinHash
from tests.llm.corpus import make_documents_df, apply_random_edits, generate_text
from tests.llm.test_alignment import longest_common_subsequence
from tests.support import create_df, simulate_executor_loss, sorted_rows


def brute_force_clusters(texts):
    def extract_shingles(text):
        words = (text or "").lower().split()
        return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]

    sequences, labels = [extract_shingles(text) for text in texts], list(
        range(len(texts))
    )
    shingle_sets = [set(sequence) for sequence in sequences]
    for a, b in combinations(range(len(texts)), 2):
        threshold = 0.8 * max(len(sequences[a]), len(sequences[b])) - 1e-9
        if (
            labels[a] == labels[b]
            or sum(s in shingle_sets[b] for s in sequences[a]) < threshold
        ):
            continue
        if longest_common_subsequence(sequences[a], sequences[b]) >= threshold:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def matching_key_fraction(left, right):
    minhash = OrderMinHash(tables=400)
    keys = minhash.keys(*minhash.shingles(pa.array([left, right])))
    return (keys[0] == keys[1]).mean()


def test_keys_depend_on_order_and_repetition_but_not_case_or_whitespace():
    rng = random.Random(0)
    parts = [generate_text(rng, 100) for _ in range(8)]
    text = " ".join(parts)
    assert matching_key_fraction(text, text.upper().replace(" ", " \n")) == 1
    assert matching_key_fraction(text, apply_random_edits(rng, text, 4)) > 0.75
    assert matching_key_fraction(text, " ".join(reversed(parts))) < 0.1
    assert matching_key_fraction(text, f"{text} {text} {text}") < 0.1


@pytest.mark.parametrize("part_shingles", [1 << 17, 1_500])
def test_clusters_match_brute_force_alignment(spark, part_shingles):
    rng = random.Random(part_shingles)
    original = generate_text(rng, 100)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    halves = generate_text(rng, 50), generate_text(rng, 50)
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(90)),
        *(f"{boilerplate} {generate_text(rng, rng.randint(8, 40))}" for _ in range(40)),
        *(" ".join(halves), " ".join(reversed(halves))),
        *(
            None,
            "",
            " \n",
            "two words",
            "Two  WORDS",
            "two others",
            "é " * 40,
            "é " * 44,
        ),
    ]
    rng.shuffle(texts)
    docs = make_documents_df(spark, enumerate(texts))
    clusters = cluster_near_duplicates(docs, part_shingles=part_shingles)
    expected = brute_force_clusters(texts)
    assert sorted_rows(clusters) == [
        (i, label, i != label) for i, label in enumerate(expected)
    ]


@pytest.mark.parametrize("n_strays", [3, 45])
def test_tiles_pair_singletons_with_all_nodes_and_limit_largest_component_replication(
    spark, n_strays
):
    rows = [(1, node, min(node, n_strays), 1) for node in range(200)]
    members = create_df(
        spark, rows, "bucket BIGINT, node BIGINT, component BIGINT, weight BIGINT"
    )
    tiles_by_node = {node: set() for node in range(200)}
    for row in near_duplicates._tiles(
        near_duplicates._filter_multi_component_buckets(members), 20
    ).collect():
        tiles_by_node[row.node].add((row.low, row.high))
    assert all(
        tiles_by_node[singleton] & tiles
        for singleton in range(n_strays)
        for tiles in tiles_by_node.values()
    )
    assert {len(tiles_by_node[node]) for node in range(n_strays, 200)} == {
        1 + n_strays // 20
    }


def test_duplicated_pages_sharing_a_template_skip_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_tiles = near_duplicates._tiles
    tiled_row_counts = []

    def tiles_spy(members, part_shingles):
        tiled_row_counts.append(members.count())
        return original_tiles(members, part_shingles)

    template = generate_text(rng, 120)
    pages = [f"{template} {generate_text(rng, 60)}" for _ in range(400)]
    texts = [f"{page} {crawl}" for page in pages for crawl in ("monday", "friday")]
    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    clusters = cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert sorted_rows(clusters) == [(i, i - i % 2, i % 2 == 1) for i in range(800)]
    assert tiled_row_counts == [0]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 60_000)
    short_text = generate_text(rng, 30)
    rows = [
        (3, long_text),
        (-1, apply_random_edits(rng, long_text, 200)),
        (5, short_text),
        (5, short_text),
        (6, short_text),
    ]
    docs = make_documents_df(
        spark,
        [
            *rows,
            (None, short_text),
            (7, f"{long_text[:150_000]} {generate_text(rng, 9)}"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df, "doc_id") == [(None,), (-1,), (5,), (7,)]


def test_no_data_loss_on_duplicate_doc_id_or_executor_failure(spark):
    rng = random.Random(3)
    duplicate_text = generate_text(rng, 40)
    unique_text = generate_text(rng, 40)
    rows = [(1, duplicate_text), (2, duplicate_text), (2, unique_text)]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*rows, (3, duplicate_text)])
    ).select("doc_id", "text")
    assert sorted_rows(deduplicated_df) == sorted(rows)
    simulate_executor_loss(spark)
    assert sorted_rows(deduplicated_df) == sorted(rows)
