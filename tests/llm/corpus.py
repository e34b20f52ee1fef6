"""Helpers for generating small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an er in or us".split()
_COMMON_WORDS = "the of and to in is it that was for on are as with by at".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "  two   spaced  words ",
    "naïve café ß İstanbul 日本語のテキスト 🙂🙂",
    "\ufeffmarked\u00a0and\u2003spaced \u2028 \x85line\x00nul\x1f",
    "it's <|endoftext|> <s> </s> <0x41> ▁marks▁ here\n\n  indented\n",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    block bucket component count digest features group host ids is_duplicate item key kept name node
    part path prefix quality score spans start tokens weight words""".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text in which about a third of the words are stop words."""

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = [f"edit{rng.randrange(10**6)}"] * n_inserted
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("x") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, with conflicting columns added."""
    return add_conflicting_columns(create_df(spark, rows, "doc_id BIGINT, text STRING"))
