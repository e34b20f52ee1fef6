"""Tests that validate sketches against exact counts and learned lags against held-out data."""

from itertools import product

import pytest
from pyspark.sql.functions import col, when

from keytally.functions.clock import DAY_MS, HOUR_MS
from keytally.operators.lateness import learn_key_lags
from keytally.plans import monitoring, sql
from keytally.plans.replay import STOP_MS
from keytally.sources.feed import MIN_TIMESTAMP_MS
from keytally.sources.tables import TICKS
from tests.support import open_tables, get_shared_data_dir, sorted_rows


@pytest.fixture(scope="module")
def many_keys(spark, tmp_path_factory):
    """Write two days of data whose key cardinality far exceeds the sketch capacity.

    Some keys have frequencies close to the hot-key thresholds.
    """
    folder = str(tmp_path_factory.mktemp("many-keys"))
    spark.range(200_000).selectExpr(
        "id AS seq",
        """CASE WHEN id % 100 = 0 THEN NULL WHEN id % 100 = 1 THEN ''
                WHEN id % 250 = 2 THEN 'lukewarm' WHEN id > 198900 THEN 'sudden'
                ELSE string(id) END AS key""",
        "1 AS value",
        f"{STOP_MS} + id DIV 100000 * {DAY_MS} + id - pmod(hash(id), {3 * HOUR_MS}) AS ts_ms",
        f"{STOP_MS} + id DIV 100000 * {DAY_MS} + id AS arrival_ms",
    ).toArrow().to_pandas().to_parquet(TICKS.path(folder))
    return folder


@pytest.fixture(params=["odd_data", "many_keys"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    with open_tables(data_dir) as conn:
        return conn.sql(query).fetchall()


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""SELECT {sql.ARRIVAL_DAY}, list_sort(list(arrival_ms - ts_ms))
                    FROM ticks WHERE ts_ms IS NOT NULL GROUP BY 1"""
    delays_by_day = dict(run_exact_query(data_dir, query))
    rows = sorted_rows(monitoring.arrival_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == list(
        product(sorted(delays_by_day), (50, 90, 95, 99))
    )
    for day, pct, record_count, delay_ms in rows:
        assert record_count == len(delays_by_day[day])
        ranks = [
            rank
            for rank, delay in enumerate(delays_by_day[day], 1)
            if delay == delay_ms
        ]
        assert (
            min(abs(rank - record_count * pct / 100) for rank in ranks)
            <= 0.001 * record_count + 1
        )


def test_live_key_estimates_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT DISTINCT hour_end, count(*) OVER (PARTITION BY hour_end),
               count(DISTINCT [key]) OVER (PARTITION BY day_end ORDER BY hour_end)
        FROM (SELECT key, {sql.window_end("ts_ms", HOUR_MS)} AS hour_end,
                     {sql.window_end("ts_ms", DAY_MS)} AS day_end FROM ticks WHERE ts_ms IS NOT NULL)"""
    expected = [
        (end_ms, record_count, pytest.approx(key_count, rel=0.05))
        for end_ms, record_count, key_count in sorted(run_exact_query(data_dir, query))
    ]
    assert sorted_rows(monitoring.live_keys_estimate(spark, data_dir)) == expected


def test_all_hot_keys_are_detected_with_bounded_count_error(spark, data_dir):
    query = f"""SELECT {sql.ARRIVAL_DAY} AS day, key, count(*),
                           sum(count(*)) OVER (PARTITION BY day) FROM ticks GROUP BY 1, 2"""
    rows = monitoring.hot_keys_stream(spark, data_dir).collect()
    hot_keys = {(row.arrival_day, row.key): row for row in rows}
    assert len(hot_keys) == len(rows)
    for day, key, record_count, day_record_count in run_exact_query(data_dir, query):
        if row := hot_keys.pop((day, key), None):
            assert row.day_records == day_record_count
            assert record_count >= 0.005 * day_record_count
            assert (
                abs(row.estimated_records - record_count) <= 0.0025 * day_record_count
            )
        else:
            assert record_count < 0.01 * day_record_count
    assert not hot_keys


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_learned_lags_outperform_fixed_lag_on_held_out_records(spark, scale):
    def quantile_loss_sql(lag):
        return f"sum(greatest(0.9 * (delay - {lag}), 0.1 * ({lag} - delay)))::DOUBLE"

    with open_tables(get_shared_data_dir(scale)) as conn:
        conn.register(
            "lags",
            monitoring.learned_key_lag(spark, get_shared_data_dir(scale)).toArrow(),
        )
        [(learned_loss, fixed_loss, triple_median_loss)] = conn.sql(f"""
            WITH delays AS (
                SELECT key, arrival_ms < {STOP_MS} AS training,
                       least(greatest(arrival_ms - ts_ms, 0), 60000) AS delay,
                       quantile_disc(delay, 0.5) FILTER (training) OVER (PARTITION BY key) middle
                FROM ticks WHERE ts_ms IS NOT NULL)
            SELECT {quantile_loss_sql("lag_ms")}, {quantile_loss_sql("5000")},
                   {quantile_loss_sql("if(training_records < 10, 5000, least(3 * middle, 60000))")}
            FROM delays JOIN lags ON delays.key IS NOT DISTINCT FROM lags.key WHERE NOT training
        """).fetchall()
    assert learned_loss < 0.9 * fixed_loss
    assert learned_loss < 1.02 * triple_median_loss


def test_learned_lags_cover_every_key_and_ignore_held_out_delays(spark, odd_data):
    ticks_df = TICKS.read(spark, odd_data)
    lags = sorted_rows(learn_key_lags(ticks_df, STOP_MS))
    query = f"""SELECT key, count(*) FILTER (arrival_ms < {STOP_MS})
                    FROM ticks WHERE ts_ms IS NOT NULL GROUP BY key"""
    assert [row[:2] for row in lags] == sorted_rows(run_exact_query(odd_data, query))
    assert all(0 <= lag_ms <= 60_000 for *_, lag_ms in lags)

    shift_ms = when(col("arrival_ms") >= STOP_MS, 30_000).otherwise(0)
    shifted_df = ticks_df.withColumn("ts_ms", col("ts_ms") - shift_ms)
    assert sorted_rows(learn_key_lags(shifted_df, STOP_MS)) == lags
    untrained_df = learn_key_lags(ticks_df, train_before_ms=MIN_TIMESTAMP_MS)
    assert {row.lag_ms for row in untrained_df.collect()} == {5_000}
