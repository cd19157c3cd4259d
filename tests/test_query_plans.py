"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import col

from tests.support import plan_of, make_isolated_session
from veleta.models import queries as models
from veleta.operators import queries as steps
from veleta.operators.sql import DAILY_SUMMARY
from veleta.operators.versions import get_latest_readings
from veleta.quality import queries as quality
from veleta.reports import queries as reports
from veleta.schemas import TEMPERATURE
from veleta.sources.inputs import read_hours


def test_readings_scan_prunes_columns_and_pushes_down_date_filter(spark, sample_dir):
    verbose_session = make_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    raw_df = read_hours(verbose_session, sample_dir).where(col("fecha") == "2024-03-01")
    plan = plan_of(get_latest_readings(raw_df, TEMPERATURE))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert set(columns) == {TEMPERATURE, "ciudad", "time", "fecha_extraccion", "fecha"}
    assert "EqualTo(fecha,2024-03-01)" in plan


def test_response_body_is_parsed_once_per_parser(spark, sample_dir):
    failures_df = steps.check_responses(spark, sample_dir).where(
        "endpoint = 'forecast'"
    )
    for plan in map(plan_of, (failures_df, steps.explode_hourly(spark, sample_dir))):
        assert (plan.count("parseJson"), plan.count("from_json")) == (1, 1)


def test_lapse_rates_shuffle_only_partial_aggregates(spark, awkward_dir):
    no_broadcast_session = make_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = plan_of(models.fit_lapse_rate(no_broadcast_session, awkward_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2 and all(
        "partial_" in node for node in shuffle_inputs
    )


@pytest.mark.parametrize(
    "query",
    [
        steps.check_responses,
        quality.backfill_requests,
        quality.city_freshness,
        quality.interpolate_temperature,
        reports.local_day_summary,
        reports.region_rollup,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas", plan_of(query(spark, sample_dir))
    )
