"""Tests for benchmark decontamination against brute-force alignment of all document-item pairs."""

import random

from keytally.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_alignment import smith_waterman
from tests.support import create_df, sorted_rows


def make_items_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "item_id BIGINT, text STRING")
    )


def test_benchmark_matches_agree_with_brute_force_alignment(spark):
    rng = random.Random(0)
    items = [generate_text(rng, rng.randint(15, 40)) for _ in range(8)]
    texts = [generate_text(rng, 60) for _ in range(20)]
    for i, item in enumerate(items * 4):
        texts.append(
            f"{generate_text(rng, 30)} {apply_random_edits(rng, item, i // 8)} {generate_text(rng, 9)}"
        )
    texts.append(f"{items[0]} {generate_text(rng, 200)} {items[1]}")
    texts += [" ".join(item.split()[:n_words]) for item in items for n_words in (6, 14)]

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            score = smith_waterman(item.split(), text.split())
            if score >= min(26, len(item.split())):
                expected.append((doc_id, item_id, score))
    matches = find_benchmark_matches(
        make_documents_df(spark, enumerate(texts)),
        make_items_df(spark, enumerate(items)),
    )
    assert len(expected) >= 42
    assert sorted_rows(matches, "doc_id", "item_id", "score") == expected


def test_flags_contamination_despite_reformatting_edge_cases_and_heavy_duplication(
    spark,
):
    rng = random.Random(1)
    item = "Which élan, of the four — named “above” — is the odd one out?"
    reformatted = "WHICH ÉLAN OF THE FOUR\n(named above) is the odd-one-out"
    rows = [
        *((doc_id, item) for doc_id in range(100, 400)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, f"{generate_text(rng, 100_000)} {reformatted}")] * 2,
        (None, item),
    ]
    items = make_items_df(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "one")]
    )
    flagged_df = flag_contamination(make_documents_df(spark, rows), items)
    actual = sorted_rows(
        flagged_df, "doc_id", "contaminated", "item_id", "similarity", "start_word"
    )
    assert actual == [
        (None, True, 7, 1.0, 0),
        *((doc_id, False, None, None, None) for doc_id in range(len(EDGE_CASE_TEXTS))),
        *[(50, True, 7, 1.0, 100_000)] * 2,
        *((doc_id, True, 7, 1.0, 0) for doc_id in range(100, 400)),
    ]


def test_document_containing_entire_benchmark_matches_every_item(spark):
    rng = random.Random(2)
    items = [generate_text(rng, 20) for _ in range(2_000)]
    docs = make_documents_df(spark, [(1, "\n".join(items))])
    matches = find_benchmark_matches(docs, make_items_df(spark, enumerate(items)))
    assert sorted_rows(matches, "item_id", "start_word") == [
        (n, 20 * n) for n in range(2_000)
    ]


def test_phrase_overlap_with_short_item_is_not_a_match(spark):
    items = make_items_df(
        spark, [(1, "What is the capital of Peru?"), (2, "Name three noble gases.")]
    )
    texts = [
        "So what is the plan for today?",
        "Lyon was once the capital of Gaul.",
        "The lamp holds three noble gases.",
        "Quiz: what is the capital city of Peru?",
        "Next, name three noble gases!",
    ]
    matches = find_benchmark_matches(make_documents_df(spark, enumerate(texts)), items)
    assert sorted_rows(matches, "doc_id", "item_id") == [(3, 1), (4, 2)]


def test_empty_benchmark_keeps_all_documents(spark):
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert sorted_rows(
        drop_contaminated(docs, make_items_df(spark, []))
    ) == sorted_rows(docs)
