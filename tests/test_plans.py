"""Physical plans keep the properties the queries rely on at scale."""

import pytest

from conftest import data_dir
from gustline.plans import stored, topics


@pytest.fixture(autouse=True)
def full_metadata(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_range_filters_reach_the_scan(spark):
    p = plan(stored.readings_for_city_range(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(city), IsNotNull(observed_at), EqualTo(city,Marovale Junction)" in p
    assert "GreaterThanOrEqual(observed_at" in p and "LessThan(observed_at" in p


def test_latest_is_a_top_k(spark):
    assert "TakeOrderedAndProject" in plan(stored.latest_reading(spark, data_dir()))
    assert "TakeOrderedAndProject" in plan(stored.recent_windows(spark, data_dir()))


def test_buffers_limit_before_the_shuffle(spark):
    p = plan(topics.recent_readings(spark, data_dir()))
    before_shuffle = p.split("Exchange hashpartitioning(city")[1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


@pytest.mark.parametrize("query", [topics.window_averages, topics.window_changelog])
def test_windows_shuffle_once(spark, query):
    assert plan(query(spark, data_dir())).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [topics.validate_raw_records, topics.window_averages, topics.current_conditions, topics.recent_readings,
     topics.reading_log_lines, topics.window_log_lines, topics.validate_window_updates],
)
def test_batch_decoding_runs_in_the_jvm(spark, query):
    p = plan(query(spark, data_dir()))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in p


def test_picks_aggregate_before_the_shuffle(spark):
    p = plan(topics.current_conditions(spark, data_dir()))
    assert p.index("partial_max_by") > p.index("Exchange")  # the partial step sits below the exchange
