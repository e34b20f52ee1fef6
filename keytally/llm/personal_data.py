"""PII detection and redaction using only Spark SQL expressions, with no shuffle.

A regex finds candidate spans, a validator checks them, and context words adjust their score.
Patterns use possessive quantifiers and match only from the start of a character run, so they take
linear time and do not grow the stack.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from keytally.llm.expressions import let, scan

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.35

# Context words that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "serial",
    "order",
    "invoice",
    "tracking",
    "isbn",
    "sku",
)

# The first two digits of Visa, Mastercard, JCB, Discover and UnionPay cards.
_CARD_ISSUER_PATTERN = "(?:4[0-9]|5[1-5]|2[2-7]|35|6[0245])"

# Maps each IBAN length to the countries that use it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string has a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Return whether an IBAN, with or without spaces, has valid check digits."""
    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def validate(match: Column) -> Column:
        digits = _extract_digits(match)
        return when(
            F.length(digits).between(min_digits, max_digits), passes_luhn(digits)
        )

    return validate


def _is_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    """Return whether an address has all eight groups, or omits some with a single ``::``."""
    return match.rlike(r"^\w+(?:(?::\w+){7}|(?!(?::+\w+){7})(?::\w+)*:(?::\w+)+)$")


def _joined_card_pattern() -> str:
    """Build a regex for a card number, plain or in groups of four, adjacent to another number."""
    suffix = "|".join(["[0-9]{12,15}", "(?: [0-9]{4}){3}", "(?:-[0-9]{4}){3}"])
    card = f"{_CARD_ISSUER_PATTERN}[0-9]{{2}}(?:{suffix})(?![0-9])"
    return f"(?=[2-6])(?:(?<=[0-9][ -]){card}|(?<![0-9]){card}(?=[ -][0-9]))"


def _iban_pattern() -> str:
    def build_pattern(length: int, countries: str) -> str:
        groups, remainder = divmod(length - 4, 4)
        tail = f" ?[A-Z0-9]{{{remainder}}}" if remainder else ""
        return (
            f"(?:{countries.replace(' ', '|')})..(?: ?[A-Z0-9]{{4}}){{{groups}}}{tail}"
        )

    alternatives = "|".join(
        build_pattern(*entry) for entry in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return f"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{alternatives})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    The leftmost non-overlapping matches of ``pattern`` that pass the ``confirm`` validator get the
    base ``score``. With ``overlapping``, a match is attempted at every position, so a rejected match
    cannot mask a valid one. With ``certain``, spans are reported regardless of score. A text is
    searched only if it contains ``hint``, or a digit when no hint is set.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull
    certain: bool = False
    hint: str | None = None
    overlapping: bool = False


_IP_CONTEXT_WORDS = ("ip", "address", "host", "server", "client", "login")
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "móvil",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context=("email", "mail", "contact", "courriel", "correo"),
        certain=True,
        hint="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        context=_IP_CONTEXT_WORDS,
        confirm=_is_ipv4,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.8,
        context=_CARD_CONTEXT_WORDS,
        confirm=_make_card_validator(16, 19),
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        confirm=lambda match: F.length(_extract_digits(match)).between(8, 15),
        certain=True,
        hint="+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        score=0.9,
        context=("iban", "bank", "account", "transfer", "konto", "compte", "cuenta"),
        confirm=passes_mod97,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.3,
        context=_CARD_CONTEXT_WORDS,
        confirm=_make_card_validator(13, 15),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=0.4,
        context=("ssn", "social security", "taxpayer"),
        confirm=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![0-9+].)(?<![0-9][ .-].)(?<![(].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    # The card and phone patterns consume a whole run of adjacent numbers, which then fails the length
    # check. These two recognizers match within such a run, e.g. a card followed by an expiry date.
    Recognizer(
        "joined_card",
        _joined_card_pattern(),
        score=0.6,
        context=_CARD_CONTEXT_WORDS,
        confirm=_make_card_validator(16, 19),
        overlapping=True,
    ),
    Recognizer(
        "joined_phone",
        r"\+(?=(?:[ ().-]*+[0-9]){16})[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?![.-]?[0-9])",
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        hint="+",
    ),
    Recognizer(
        "ipv6",
        r"(?i)(?:[23][0-9a-f]|f[de])(?<![0-9a-z]..)(?<![0-9a-f]:..)[0-9a-f]{2}"
        r"(?:::?[0-9a-f]{1,4}){1,7}+(?!:{0,2}[0-9a-z])",
        score=0.7,
        context=_IP_CONTEXT_WORDS,
        confirm=_is_ipv6,
        hint=":",
    ),
)


def _context_word_flag(context: Column, words: Sequence[str]) -> Column:
    return context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, min_score: float
) -> Column:
    """Find the validated, scored spans for one recognizer.

    A text alternates gap, match, gap, ..., gap, so a cumulative sum of lengths gives each match's
    offset. An overlapping match consumes only its first character; the rest is in the next gap.
    """
    pattern = (
        f"(?=({recognizer.pattern}))(?s:.)"
        if recognizer.overlapping
        else recognizer.pattern
    )

    def consumed_length(match: Column) -> Column:
        return lit(1) if recognizer.overlapping else F.length(match)

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(match: Column, i: Column, ends: Column) -> Column:
            window_size = lit(_CONTEXT_CHARS)
            start = ends[i + 1] - consumed_length(match)
            after = substring(
                gaps[i + 1], F.length(match) - consumed_length(match) + 1, window_size
            )
            context = concat_ws(" ", right(gaps[i], window_size), after)
            context_score = _context_word_flag(
                context, recognizer.context
            ) - _context_word_flag(context, _NEGATIVE_CONTEXT_WORDS)
            score = F.round(recognizer.score + _CONTEXT_WEIGHT * context_score, 2)
            candidate = struct(
                lit(recognizer.kind).alias("kind"),
                start.alias("start"),
                (start + F.length(match)).alias("end"),
                greatest(lit(0.0), least(lit(1.0), score)).alias("score"),
            )
            return when(recognizer.confirm(match), candidate)

        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + consumed_length(match)
        )
        return let(
            scan(lengths, operator.add),
            lambda ends: transform(
                matches, lambda match, i: build_span(match, i, ends)
            ),
        )

    parts = struct(
        regexp_extract_all(text, lit(pattern), int(recognizer.overlapping)).alias(
            "matches"
        ),
        split(text, pattern).alias("gaps"),
    )
    threshold = 0.0 if recognizer.certain else min_score
    return F.filter(let(parts, build_spans), lambda span: span["score"] >= threshold)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of PII spans, ordered by recognizer and then by start offset.

    Each span has ``kind``, ``start``, ``end`` and ``score``. Offsets are zero-based code point
    positions, and ``end`` is exclusive. Spans of different kinds may overlap. A null or empty text
    has no spans.
    """

    def apply_recognizers(has_digit: Column) -> Column:
        span_arrays = (
            when(
                text.contains(recognizer.hint) if recognizer.hint else has_digit,
                _find_recognizer_spans(text, recognizer, min_score),
            ).otherwise(array().cast(_SPANS_TYPE))
            for recognizer in recognizers
        )
        return concat(*span_arrays)

    return let(text.rlike("[0-9]"), apply_recognizers)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the placeholder of the span that starts first.
    """

    def build_redacted_text(parts: Column) -> Column:
        sorted_spans = parts["ordered"]
        max_ends = parts["reach"]

        def build_segment(span: Column, i: Column) -> Column:
            gap_end = coalesce(get(sorted_spans, i + 1)["start"], parts["length"])
            gap_length = greatest(gap_end - max_ends[i + 1], lit(0))
            gap = substring(parts["wide"], 4 * max_ends[i + 1] + 1, 4 * gap_length)
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
            gap = decode(concat(lit("\ufeff".encode("utf-32-be")), gap), "UTF-32")
            placeholder = when(
                span["start"] >= max_ends[i], format_string("<%S>", span["kind"])
            )
            return concat_ws("", placeholder, gap)

        prefix = left(text, sorted_spans[0]["start"])
        return concat(prefix, array_join(transform(sorted_spans, build_segment), ""))

    def replace_spans(sorted_spans: Column) -> Column:
        # Slicing UTF-32 is linear in the slice length, whereas UTF-8 must be scanned from the start.
        parts = struct(
            sorted_spans.alias("ordered"),
            scan(sorted_spans["end"], greatest).alias("reach"),
            encode(text, "UTF-32").alias("wide"),
            F.length(text).alias("length"),
        )
        return when(size(sorted_spans) > 0, let(parts, build_redacted_text)).otherwise(
            text
        )

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    return let(sort_array(transform(spans, to_sort_key)), replace_spans)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row; see ``find_pii_spans``."""
    spans = find_pii_spans(col("text"), recognizers, min_score)
    return docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Redact PII in ``text``, preserving all rows and columns. Null texts remain null."""

    def redact(text: Column) -> Column:
        return redact_spans(text, find_pii_spans(text, recognizers, min_score))

    return docs.withColumn("text", let(make_valid_utf8("text"), redact))
