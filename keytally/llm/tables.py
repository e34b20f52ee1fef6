"""Corpus table definitions, tokenizer paths and intermediate tables in shared storage."""

import os

from pyspark.sql import DataFrame

from keytally.session import scoped_conf
from keytally.sources.tables import Table
from keytally.storage import materialize

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = Table("labels", "doc_id BIGINT, quality INT, toxic INT")
BENCHMARK = Table("benchmark", "item_id BIGINT, text STRING")
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")
CONVERSATIONS = Table(
    "conversations", "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
)

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def materialize_step(df: DataFrame, directory: str) -> DataFrame:
    """Write ``df`` to a new table and read it back, cleaning up the upstream shuffle files."""
    with scoped_conf(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, directory)
