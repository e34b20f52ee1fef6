"""Test PII detection and redaction against Python's regular expressions.

All addresses and numbers are synthetic or taken from published examples.
"""

import random
import re
from contextlib import suppress
from ipaddress import IPv6Address

from keytally.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import sorted_rows


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


HIGH_CONFIDENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    spans_df = find_personal_data(make_documents_df(spark, enumerate(texts)))
    return [spans for _, spans in sorted_rows(spans_df)]


def test_high_confidence_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"  ..--@+()a1_é🙂\n٣",
        "255",
        "256",
        "0000000000007",
        "b@c.de",
        "1.2.3",
        "+1 555 0100",
    ]
    parts += ["4111 1111 1111 1111", "5500-0000-0000-0004", " order "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=25)) for _ in range(1_500)),
    ]
    expected = [find_high_confidence_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(
        HIGH_CONFIDENCE_DETECTORS
    )
    actual = [
        [s[:3] for s in spans if s.kind in HIGH_CONFIDENCE_DETECTORS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == expected


def test_checksums_validate_matches_and_context_words_adjust_confidence(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 NOW": [("iban", 4, 31, 0.9)],
        "IBAN: GB82WEST12345698765432": [("iban", 6, 28, 1.0)],
        "IBAN: GB83WEST12345698765432": [],
        "my Amex is 378282246310005": [("short_card", 11, 26, 0.65)],
        "my Amex is 378282246310006": [],
        "a discard of 378282246310005": [],
        "SSN 123-45-6789": [("ssn", 4, 15, 0.75)],
        "SSN 000-45-6789 or 1123-45-6789": [],
        "(202) 555-0100 is my phone": [("local_phone", 0, 14, 0.65)],
        "call +1 (202) 555-0100": [("phone", 5, 22, 1.0)],
        "lot 202-555-0100": [],
        "at 10.0.0.1": [("ip", 3, 11, 0.6)],
        "version 10.0.0.1": [("ip", 8, 16, 0.25)],
    }
    assert dict(zip(expected, collect_spans(spark, expected))) == expected


def test_redacts_adjacent_numbers(spark):
    expected = {
        "+1 (202) 555-0100 4111111111111111 x": "<JOINED_PHONE> <JOINED_CARD> x",
        "+1 (202) 555-0100 192.168.100.200": "<JOINED_PHONE> <IP>",
        "🙂 +1 202 555 0100 2024-10-27": "🙂 <JOINED_PHONE> 2024-10-27",
        "4111111111111111 5500000000000004": "<JOINED_CARD> <JOINED_CARD>",
        "é 4111 1111 1111 1111 12/27": "é <JOINED_CARD> 12/27",
        "4001 5500 0000 0000 0004": "4001 <JOINED_CARD>",
        "10.0.0.1 5500-0000-0000-0004.": "<IP> <JOINED_CARD>.",
        "4111111111111112 12345": "4111111111111112 12345",
        "serial 4111111111111111 12345": "serial 4111111111111111 12345",
        "+12345678901234567890": "+12345678901234567890",
    }
    years = " ".join(map(str, range(1900, 2100)))
    redacted_df = redact_personal_data(
        make_documents_df(spark, enumerate([*expected, years]))
    )
    assert sorted_rows(redacted_df, "doc_id", "text") == [
        *enumerate([*expected.values(), years])
    ]


def test_ipv6_detection_matches_standard_library(spark):
    def is_valid_ipv6(text):
        with suppress(ValueError):
            return bool(IPv6Address(text))

    rng = random.Random(0)
    groups = [":db8", ":0", ":AB12", ":7", ":ffff", "::1", ":12345"]
    texts = ["2001" + "".join(rng.choices(groups, k=size % 10)) for size in range(600)]
    expected = [
        [("ipv6", 3, 3 + len(text))] if is_valid_ipv6(text) else [] for text in texts
    ]
    assert sum(map(bool, expected)) > 50
    actual = collect_spans(spark, (f"at {text}, 12:30:45 std::map" for text in texts))
    assert [[span[:3] for span in spans] for spans in actual] == expected


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "a@b" + ".c" * 100_000,
        "é a@b.cd" * 5_000,
    ]
    spans = collect_spans(spark, texts)
    assert [len(doc_spans) for doc_spans in spans] == [0, 0, 1, 5_000]
    assert [span.start for span in spans[3]] == list(range(2, 40_000, 8))


def test_redaction_replaces_only_detected_spans(spark):
    expected = {
        **{text: text for text in EDGE_CASE_TEXTS},
        "a@b.cd": "<EMAIL>",
        "\ufeff🙂 a@b.cd\ufeffé 10.0.0.1, 日本": "\ufeff🙂 <EMAIL>\ufeffé <IP>, 日本",
        "x me@10.0.0.1.example y +1 202 555 0100.": "x <EMAIL> y <PHONE>.",
        "4111 1111 1111 1111@b.cd!": "<CARD>!",
        "é a@b.cd" * 600: "é <EMAIL>" * 600,
    }
    docs_df = make_documents_df(spark, enumerate(expected))
    redacted_df = redact_personal_data(docs_df.union(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert sorted_rows(redacted_df, "doc_id", "text") == sorted(
        [*enumerate(expected.values())] * 2
    )


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    find_personal_data(redact_personal_data(docs_df)).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
