"""Test the quality classifier on held-out data and the quality rules against a Python reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keytally.llm.boosting import GradientBooster
from keytally.llm.quality_classifier import (
    fit_quality_model,
    keep_good,
    score_quality,
    extract_text_features,
)
from keytally.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality_rules,
    fit_language_profiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import create_df, sorted_rows

BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

# Transformations that deliberately turn prose into low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper(),
    lambda text: text.replace(" ", " ## "),
    lambda text: " ".join(word for word in text.split() if len(word) > 4),
]


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_labels_df(spark, rows):
    return add_conflicting_columns(create_df(spark, rows, "doc_id BIGINT, quality INT"))


def test_boosting_learns_xor_and_scores_match_manual_tree_traversal():
    samples = np.random.default_rng(0).normal(size=(4_000, 3))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.2)).astype(int)
    model = GradientBooster().fit(samples[:3_000], labels[:3_000])
    scores = model.probabilities(samples[3_000:])
    assert ((scores > 0.5) == labels[3_000:]).mean() > 0.97

    for sample, score in zip(samples[3_000:3_020], scores):
        logit = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            logit += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a b c d e " * 3] * 2
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert np.isfinite(unbatched_features).all()
    assert (extract_text_features(pa.array(texts)) == unbatched_features).all()


def test_classifier_is_accurate_on_held_out_documents(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(600)]
    texts[::4] = [rng.choice(TEXT_CORRUPTIONS)(text) for text in texts[::4]]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 600), (None, texts[1]), (1, texts[1])]
    edge_case_rows.append((700, generate_text(rng, 300_000)))
    docs_df = make_documents_df(spark, [*enumerate(texts), *edge_case_rows])
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    labels += [(1, 1), (None, 0), (401, None), (402, 7), (9_999, 0)]

    model = fit_quality_model(docs_df, make_labels_df(spark, labels), max_examples=300)
    assert 295 <= model.n_examples <= 300
    scores = sorted_rows(score_quality(docs_df, model))
    assert len(scores) == len(texts) + len(edge_case_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scores
    )
    held_out = [
        (doc_id, predicted)
        for doc_id, _, predicted in scores[1:]
        if 400 <= doc_id < 600
    ]
    assert sum(predicted == (doc_id % 4 > 0) for doc_id, predicted in held_out) >= 198
    assert sorted_rows(keep_good(docs_df, model), "doc_id") == [
        row[:1] for row in scores if row[2]
    ]


def test_classifier_without_labels_returns_neutral_scores_and_keeps_all_documents(
    spark,
):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_quality_model(docs_df, make_labels_df(spark, []))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}
    assert keep_good(docs_df, model).count() == len(EDGE_CASE_TEXTS)


def test_jensen_shannon_distance_matches_hand_computed_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 3], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_base_counts_match_python_and_determine_verdict_without_language_profiles(
    spark,
):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "é<\t",
        "\n",
        " \n",
        "abcdefgh\0\r\n",
        "\x0b",
        "\u00a0",
        "x y z w\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=size)) for size in range(200)),
    ]
    rows = [
        *enumerate([*texts, generate_text(rng, 100_000) * 2]),
        (4, "one"),
        (None, "no id"),
    ]
    verdicts_df = evaluate_quality_rules(make_documents_df(spark, rows), references=[])
    counts = ((doc_id, *base_counts(text)) for doc_id, text in rows)
    expected = sorted_rows((*row, not row[-1]) for row in counts)
    assert sorted_rows(verdicts_df, "doc_id", *BASE_COLUMNS, "kept") == expected


def test_language_profiles_fitted_on_noisy_data_reject_corrupted_text(spark):
    rng = random.Random(0)
    clean_rows = [("xx", generate_text(rng, rng.randint(20, 400))) for _ in range(100)]
    clean_rows += [
        ("yy", generate_text(rng, rng.randint(20, 400))[::-1]) for _ in range(100)
    ]
    clean_rows += [
        (None, generate_text(rng, 200)),
        ("yy", generate_text(rng, 200)),
        ("rare", generate_text(rng, 200)),
    ]
    too_short_to_classify = [("xx", " ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))]
    corrupted_rows = [
        ("xx", corrupt(generate_text(rng, 600))) for corrupt in TEXT_CORRUPTIONS * 10
    ] + [("xx", None)]
    rows = [
        (i, *row)
        for i, row in enumerate(clean_rows + too_short_to_classify + corrupted_rows)
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, lang STRING, text STRING")
    )

    profiles = fit_language_profiles(docs_df)
    assert [profile.lang for profile in profiles] == ["xx", "yy"]
    verdicts = sorted_rows(
        evaluate_quality_rules(docs_df, profiles), "doc_id", "kept", "nearest_lang"
    )
    assert [kept for _, kept, _ in verdicts] == [True] * (len(clean_rows) + 1) + [
        False
    ] * len(corrupted_rows)
    assert [lang for *_, lang in verdicts[:203]] == ["xx"] * 100 + ["yy"] * 100 + [
        "xx"
    ] * 3
    assert [
        profile.lang for profile in fit_language_profiles(docs_df.drop("lang"))
    ] == [None]
