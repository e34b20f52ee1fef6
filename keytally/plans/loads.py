"""Queries that generate, load, validate and export stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keytally.jobs import loads
from keytally.plans import sql
from keytally.sources.generators import generate_feeds_like
from keytally.sources.tables import COUNTERS, TICK_LINES, TICKS
from keytally.storage import scratch_folder

_ERROR_MESSAGE = f"'Bad data [' || {sql.VALUE_TEXT} || '] ...'"

GENERATED_FEEDS_SQL = """
    SELECT feed, key, record_no, (start + step * record_no)::INT AS value,
           started_ms + period_ms * record_no AS ts_ms
    FROM (SELECT key, row_number() OVER source - 1 AS record_no,
                 min(arrival_ms) OVER source AS started_ms
          FROM counters WINDOW source AS (PARTITION BY key)),
         (VALUES ('counter', 1, 1, 100), ('counter_from_2', 2, 1, 500), ('constant', 1, 0, 1000))
             feeds(feed, start, step, period_ms)
"""


def source_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate counter and constant feeds for load tests, matching the real keys and volume."""
    return generate_feeds_like(COUNTERS.read(spark, data_dir))


PARSED_LINES_SQL = r"""
    WITH split AS (
        SELECT line_id, regexp_extract(
            line, '(?s)^\((.*),(null|-?[0-9]+),(null|-?[0-9]+)\)$', ['k', 'v', 't']) AS f
        FROM tick_lines),
    typed AS (
        SELECT line_id, f.k, TRY_CAST(f.v AS INT) AS v, TRY_CAST(f.t AS DECIMAL(18))::BIGINT AS t,
               coalesce((f.v = 'null' OR v IS NOT NULL) AND (f.t = 'null' OR t IS NOT NULL), false)
                   AS is_valid
        FROM split)
    SELECT line_id, is_valid, if(is_valid, nullif(k, 'null'), NULL) AS key,
           if(is_valid, v, NULL) AS value, if(is_valid, t, NULL) AS ts_ms
    FROM typed
"""


def load_tuple_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw lines and return the parsed and quarantined rows with an ``is_valid`` flag."""
    lines = TICK_LINES.read(spark, data_dir)
    parsed, quarantined = loads.load_lines(lines, scratch_folder(spark, "lines"))
    combined = parsed.withColumn("is_valid", lit(True)).unionByName(
        quarantined.withColumn("is_valid", lit(False)), allowMissingColumns=True
    )
    return combined.select("line_id", "is_valid", "key", "value", "ts_ms")


EXPORTED_LINES_SQL = f"""
    SELECT {sql.ARRIVAL_DAY} AS arrival_day,
           concat('(', {sql.KEY_TEXT}, ',', {sql.VALUE_TEXT}, ',', {sql.ARRIVAL_TIMESTAMP_TEXT}, ')') AS line
    FROM ticks
"""


def export_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records as text, partitioned by arrival day, and return the formatted lines.

    The lines are not read back from the files because a newline in a key would split its record.
    """
    loads.export_lines(TICKS.stream(spark, data_dir), scratch_folder(spark, "export"))
    return loads.format_export_lines(TICKS.read(spark, data_dir))


DELIVERY_VALIDATION_SQL = f"""
    SELECT key, {sql.ARRIVAL_DAY} AS arrival_day, count(*) AS records,
           count(*) FILTER (bad) AS bad_records, NOT bool_or(bad) AS accepted,
           first(seq ORDER BY arrival_ms, seq) FILTER (bad) AS first_bad_seq,
           first({_ERROR_MESSAGE} ORDER BY arrival_ms, seq) FILTER (bad) AS message
    FROM (SELECT *, {sql.is_bad(20)} OR ts_ms IS NULL AS bad FROM ticks) GROUP BY 1, 2
"""


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each key's daily delivery only if fully valid, and return the validation results."""
    return loads.gate_deliveries(
        TICKS.read(spark, data_dir), scratch_folder(spark, "gate")
    )


QUARANTINE_SQL = f"""
    SELECT seq, key, value, ts_ms,
           CASE WHEN ts_ms IS NULL THEN 'no_time' WHEN value IS NULL THEN 'no_value'
                WHEN value % 20 = 0 THEN 'bad_value' END AS reason,
           {_ERROR_MESSAGE} AS message
    FROM ticks WHERE reason IS NOT NULL
"""


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records into valid and quarantine tables, and return the quarantined records."""
    output = scratch_folder(spark, "split")
    return loads.split_off_bad_records(TICKS.read(spark, data_dir), output).drop(
        "arrival_ms"
    )
