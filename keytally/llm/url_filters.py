"""Classify pages by URL using allow/block rules, with a word-based spam model as the fallback.

Hosts and paths concatenate words, so they are first segmented with a unigram model and the Viterbi
algorithm. Hosts containing a known spam word then serve as positive examples for a multinomial
naive Bayes model, which also learns co-occurring host and path words. Both models are DataFrames
applied through joins, so neither has a size limit.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    exp,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

from keytally.llm.tables import materialize_step
from keytally.operators.joins import join_aggregate
from keytally.storage import scratch_folder, temporary_folder

# Keywords that indicate gambling, pharmacy, adult, piracy and advertising hosts.
SPAM_WORDS = (
    *(
        "casino",
        "casinos",
        "poker",
        "bets",
        "betting",
        "gambling",
        "jackpot",
        "slots",
        "lottery",
    ),
    *("pills", "viagra", "cialis", "payday"),
    *("adult", "porn", "xxx", "escort", "escorts"),
    *("warez", "keygen"),
    *("ads", "adserver", "spam", "malware", "phishing"),
)

# A hostname label has at most 63 characters; longer letter runs are split into chunks of that size.
_NAME_PATTERN = "[a-z]{1,63}"
_MAX_WORD_LENGTH = 24
# An out-of-vocabulary word costs the same as a word seen once, plus this penalty per letter.
_LETTER_COST = 2.0
# Minimum probability that the unigram model assigns to a spam word.
_SPAM_WORD_FREQUENCY = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def _parse_host_and_path(url: Column) -> dict[str, Column]:
    def extract_group(group: int) -> Column:
        return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))

    host = translate(extract_group(1), string.ascii_uppercase, string.ascii_lowercase)
    return {"host": host, "path": extract_group(2)}


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule, breaking ties by list order."""

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(host_matches & col("path").startswith(rule.path), struct(*fields))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)


def _extract_names(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_NAME_PATTERN), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Count the ASCII-letter words in the ``text`` column, returning ``word`` and ``uses``."""
    words = texts.select(explode(split(lower("text"), r"\P{L}+")).alias("word"))
    ascii_words = words.filter(col("word").rlike(f"^[a-z]{{1,{_MAX_WORD_LENGTH}}}$"))
    return ascii_words.groupBy("word").agg(F.count("*").alias("uses"))


def count_title_words(pages: DataFrame) -> DataFrame:
    """Apply ``count_words`` to the page titles in ``html`` to build a site-name vocabulary."""
    title = regexp_extract("html", "(?i)<title[^<>]*>([^<]*)", 1)
    return count_words(pages.select(title.alias("text")))


def segment_names(
    names: DataFrame, vocabulary: DataFrame, total_count: int
) -> DataFrame:
    """Segment each distinct ``name`` into its most likely ``words`` using ``count_words`` output."""
    name = col("name")
    log_total = log(lit(float(total_count)))

    def slice_name(start: Column, end: Column) -> Column:
        return substring(name, start + 1, end - start)

    def get_substrings_ending_at(end: Column) -> Column:
        starts = sequence(greatest(end - _MAX_WORD_LENGTH, lit(0)), end - 1)
        return transform(starts, lambda start: slice_name(start, end))

    ends = sequence(lit(1), length(name))
    candidates = array_distinct(flatten(transform(ends, get_substrings_ending_at)))
    cost_entry = when(col("uses") > 0, struct("word", log_total - log("uses")))
    distinct_names = names.select("name").filter(length(name) > 0).distinct()
    lattices = (
        join_aggregate(
            distinct_names.withColumn("word", explode(candidates)),
            vocabulary,
            "word",
            "left",
        )
        .groupBy("name")
        .agg(map_from_entries(collect_list(cost_entry)).alias("costs"))
    )

    def viterbi_step(best: Column, end: Column) -> Column:
        """Extend ``best``, where ``best[i]`` is the lowest-cost split of the first ``i`` letters."""

        def append_word(prefix: Column, start: Column) -> Column:
            word = slice_name(start, end)
            oov_cost = log_total + _LETTER_COST * (end - start)
            cost = prefix["cost"] + coalesce(try_element_at("costs", word), oov_cost)
            words = concat(prefix["words"], array(word))
            return struct(cost.alias("cost"), words.alias("words"))

        return concat(best, array(array_min(transform(best, append_word))))

    base_case = array(struct(lit(0.0), array()))
    initial_state = base_case.cast("array<struct<cost: double, words: array<string>>>")
    best_segmentation = element_at(aggregate(ends, initial_state, viterbi_step), -1)
    return lattices.select("name", best_segmentation["words"].alias("words"))


def _segment_url_names(
    urls: DataFrame, vocabulary: DataFrame, spam_words: Sequence[str], folder: str
) -> DataFrame:
    """Apply ``segment_names`` to every run of letters in ``host`` and ``path``.

    Hyphenated host labels have explicit word boundaries, so their words extend the vocabulary.
    """
    hosts = urls.select("host").distinct()
    labels = hosts.select(explode(split("host", r"\.")).alias("text"))
    label_words = count_words(labels.filter(col("text").contains("-")))
    vocabulary = materialize_step(
        vocabulary.select("word", "uses").union(label_words), f"{folder}/words"
    )
    total_count = (vocabulary.agg(F.sum("uses")).first()[0] or 0) + round(
        1 / _SPAM_WORD_FREQUENCY
    )
    spam_counts = urls.sparkSession.range(1).select(
        explode(lit(list(spam_words)).cast("array<string>")).alias("word"),
        lit(round(total_count * _SPAM_WORD_FREQUENCY)).alias("uses"),
    )
    word_counts = (
        vocabulary.unionByName(spam_counts)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    names = urls.select(explode(_extract_names(concat("host", "path"))).alias("name"))
    return materialize_step(
        segment_names(names, word_counts, total_count), f"{folder}/segments"
    )


def _with_words(urls: DataFrame, column: str, segments: DataFrame) -> DataFrame:
    """Add ``<column>_words``, containing the segmented words of ``column`` in order."""
    indexed_names = posexplode(_extract_names(col(column))).alias("place", "name")
    names = urls.select(column).distinct().select(column, indexed_names)
    words = flatten(sort_array(collect_list(struct("place", "words")))["words"])
    segmented = (
        join_aggregate(names, segments, "name")
        .groupBy(column)
        .agg(words.alias("words"))
    )
    joined = join_aggregate(urls, segmented, column, "left")
    return joined.select(
        *urls.columns, coalesce("words", array()).alias(f"{column}_words")
    )


def compute_spam_scores(examples: DataFrame, smoothing: float = 10.0) -> DataFrame:
    """Fit multinomial naive Bayes to ``tokens`` and ``is_spam``, and score the same rows.

    Rows are keyed by ``host`` and ``path``. Each class gets ``smoothing`` pseudo-counts from the
    pooled token distribution, so rare tokens do not bias the score toward the minority class.
    """
    is_spam = col("is_spam")
    token_count = size("tokens")
    n_spam, n_ham, n_spam_tokens, n_ham_tokens = (
        count or 0
        for count in examples.agg(
            count_if(is_spam),
            count_if(~is_spam),
            F.sum(when(is_spam, token_count)),
            F.sum(when(~is_spam, token_count)),
        ).first()
    )
    pseudo_count = smoothing * F.count("*") / max(n_spam_tokens + n_ham_tokens, 1)
    spam_likelihood = (count_if(is_spam) + pseudo_count) / (n_spam_tokens + smoothing)
    ham_likelihood = (count_if(~is_spam) + pseudo_count) / (n_ham_tokens + smoothing)
    tokens = examples.select(
        "host", "path", "is_spam", explode("tokens").alias("token")
    )
    # Cast to decimal so the sum is deterministic regardless of aggregation order.
    weight = log(spam_likelihood / ham_likelihood).cast("decimal(12, 8)")
    weights = tokens.groupBy("token").agg(weight.alias("weight"))

    ham_likelihood_ratio = exp(least(-F.sum("weight").cast("double"), lit(500.0)))
    score = (
        lit(n_spam) / (n_spam + n_ham * ham_likelihood_ratio) if n_spam else lit(0.0)
    )
    weighted_tokens = join_aggregate(tokens, weights, "token")
    return weighted_tokens.groupBy("host", "path").agg(score.alias("block_score"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    vocabulary: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``host``, ``path``, matching ``rule`` and ``verdict`` per ``page_id`` and ``url``.

    The host follows the first ``://`` and is lowercased. If no rule matches, a page is blocked when
    its ``block_score`` exceeds ``threshold``. ``host_words`` and ``path_words`` show how the URL
    was segmented using ``vocabulary``. A null URL, or one without ``://``, has an empty host and
    path. A URL without letters scores 0. URLs are deduplicated before training.
    """
    spark = pages.sparkSession
    parsed_pages = pages.select("page_id", "url").withColumns(
        _parse_host_and_path(col("url"))
    )
    path_tokens = transform("path_words", lambda word: concat(lit("/"), word))
    training_cols = {
        "tokens": concat("host_words", path_tokens),
        "is_spam": arrays_overlap(
            "host_words", lit(list(spam_words)).cast("array<string>")
        ),
    }
    with temporary_folder(spark, "url-words") as temp_folder:
        urls = materialize_step(
            parsed_pages.select("host", "path").distinct(), f"{temp_folder}/urls"
        )
        segments = _segment_url_names(urls, vocabulary, spam_words, temp_folder)
        for column in ("host", "path"):
            urls = _with_words(urls, column, segments)
        examples = materialize_step(
            urls.withColumns(training_cols), scratch_folder(spark, "urls")
        )
    scored_urls = examples.join(compute_spam_scores(examples), ["host", "path"], "left")

    rule = _longest_matching_rule(rules)
    score = coalesce("block_score", lit(0.0))
    model_verdict = when(score > threshold, "block").otherwise("allow")
    return join_aggregate(parsed_pages, scored_urls, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], model_verdict).alias("verdict"),
        score.alias("block_score"),
        "host_words",
        "path_words",
    )
