"""Test URL rules, hostname segmentation and naive Bayes spam scoring. All hosts are synthetic."""

import math
import random
from itertools import pairwise, product

import pytest

from keytally.llm.queries import URL_RULES
from keytally.llm.url_filters import (
    compute_spam_scores,
    classify_urls,
    segment_names,
    count_title_words,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import create_df, sorted_rows


def make_vocabulary_df(spark, word_counts):
    return create_df(spark, word_counts.items(), "word STRING, uses BIGINT")


def collect_verdicts(spark, urls, word_counts, *columns):
    pages_df = add_conflicting_columns(
        create_df(spark, enumerate(urls), "page_id BIGINT, url STRING")
    )
    verdicts_df = classify_urls(
        pages_df, URL_RULES, make_vocabulary_df(spark, word_counts)
    )
    return [row[1:] for row in sorted_rows(verdicts_df, "page_id", *columns)]


def test_longest_matching_rule_takes_precedence(spark):
    long_name = "x" * 5_000
    expected = {
        "https://A.Example.ORG/es/1?q#f": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/\n://y": ("com", "/de/\n://y", "com/de/", "block"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://É.net#/a": ("É.net", "", None, "allow"),
        "http://10.0.0.1/2": ("10.0.0.1", "/2", None, "allow"),
        f"http://{long_name}/{long_name}": (long_name, f"/{long_name}", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts = collect_verdicts(
        spark, [*expected] * 2, {}, "host", "path", "rule", "verdict"
    )
    assert verdicts == [*expected.values()] * 2


def test_viterbi_finds_minimum_cost_segmentation(spark):
    word_counts = {"a": 3, "ab": 40, "ba": 17, "abb": 5, "cab": 29}
    rng = random.Random(0)

    def compute_cost(words):
        return sum(
            math.log(100 / word_counts.get(w, 1)) + 2 * len(w) * (w not in word_counts)
            for w in words
        )

    def iter_segmentations(name):
        for split_mask in product([False, True], repeat=len(name) - 1):
            boundaries = [
                0,
                *(pos for pos, is_split in enumerate(split_mask, 1) if is_split),
                len(name),
            ]
            yield [name[start:end] for start, end in pairwise(boundaries)]

    names = {"".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(150)}
    names_df = create_df(spark, [(name,) for name in [*names, "", None]], "name STRING")
    words_by_name = dict(
        segment_names(names_df, make_vocabulary_df(spark, word_counts), 100).collect()
    )
    assert words_by_name.keys() == names
    for name, words in words_by_name.items():
        assert "".join(words) == name
        assert compute_cost(words) == pytest.approx(
            min(map(compute_cost, iter_segmentations(name)))
        )


def test_naive_bayes_matches_hand_computed_scores(spark):
    rows = [
        ("a", "", ["x", "x"], True),
        ("b", "", ["x", "y"], False),
        ("c", "", ["y"], False),
    ]
    examples_df = create_df(
        spark, rows, "host STRING, path STRING, tokens ARRAY<STRING>, is_spam BOOLEAN"
    )
    x_ratio = (5 / 7) / (4 / 8)
    y_ratio = (2 / 7) / (4 / 8)
    expected = [
        odds / (odds + 2) for odds in (x_ratio * x_ratio, x_ratio * y_ratio, y_ratio)
    ]
    scores = sorted_rows(compute_spam_scores(examples_df, smoothing=5))
    assert [score for *_, score in scores] == pytest.approx(expected)


def test_spam_correlated_words_block_hosts_without_spam_keywords(spark):
    word_counts = dict.fromkeys(
        "lucky bonus best city news garden roads library".split(), 50
    )
    spam_parts = product(
        ["luckybonus", "bestbonus"], ["casino", "poker", "slots"], ["win"], range(5)
    )
    clean_parts = product(
        ["city", "best"], ["news", "garden", "roads", "library"], ["story"], range(9)
    )
    url_parts = [("lucky", "bonus", "win", 0), *spam_parts, *clean_parts]
    urls = [
        f"http://{prefix}{suffix}.net/{directory}/{n}"
        for prefix, suffix, directory, n in url_parts
    ]
    verdicts = collect_verdicts(spark, urls, word_counts, "verdict", "host_words")
    assert [verdict for verdict, _ in verdicts] == ["block"] * 31 + ["allow"] * 72
    assert verdicts[1][1] == ["lucky", "bonus", "casino", "net"]


def test_concatenated_path_words_score_same_as_delimited_words(spark):
    word_counts = dict.fromkeys("free bonus city news story".split(), 50)
    urls = [
        *(
            "http://plain.net/FreeBonus/1",
            "http://plain.net/free-bonus/2",
            "http://plain.net/3",
        ),
        *(f"http://casino.net/free/bonus/{number}" for number in range(20)),
        *(f"http://citynews.net/story/{number}" for number in range(60)),
    ]
    concatenated, delimited, baseline, *_ = collect_verdicts(
        spark, urls, word_counts, "path_words", "block_score"
    )
    assert concatenated == delimited
    assert (concatenated[0], baseline[0]) == (["free", "bonus"], [])
    assert concatenated[1] > 10 * baseline[1]


def test_vocabulary_is_built_from_page_titles(spark):
    pages = [("<TITLE lang=en>City news, café news</title><p>body",), (None,), ("",)]
    word_counts_df = count_title_words(create_df(spark, pages, "html STRING"))
    assert sorted_rows(word_counts_df) == [("city", 1), ("news", 2)]
