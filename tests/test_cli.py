"""End-to-end CLI tests, from recorded or synthetic API responses to the report."""

import json
from functools import partial

import pytest

from tests.support import (
    assert_same_table,
    make_forecast_response,
    make_df,
    rows_of,
    run_sql,
)
from veleta import Lake, cli
from veleta.plans.sql import REPORT_FROM_RESPONSES
from veleta.quality.queries import metadata_join_audit, run_audit
from veleta.schemas import FORECAST_RESPONSES
from veleta.sources.transport import HttpTransport

pytestmark = pytest.mark.usefixtures("spark")


def test_load_compact_process_and_report(spark, awkward_dir, tmp_path):
    lake_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--format",
        "orc",
        "--processed-by-date",
    ]
    assert cli.main(["load", "--data", awkward_dir, *lake_args]) == 1
    assert cli.main(["process", *lake_args]) == 0
    assert cli.main(["compact", *lake_args]) == 0
    assert cli.main(["report", "--output", str(tmp_path / "report"), *lake_args]) == 0
    report = spark.read.parquet(str(tmp_path / "report")).toArrow()
    assert_same_table(report, run_sql(REPORT_FROM_RESPONSES, awkward_dir))


def test_extract_polls_configured_locations(spark, tmp_path, monkeypatch):
    def fake_get(url, _timeout):
        if "name=" in url:
            return 200, json.dumps({"results": [{"id": 4}]})
        return 200, json.dumps(
            {"hourly": {"time": [url.split("start_date=")[1][:10] + "T00:00"]}}
        )

    monkeypatch.setattr(cli, "HttpTransport", partial(HttpTransport, get=fake_get))
    (tmp_path / "list.csv").write_text(
        'nombre,latitud,longitud\n"Año, Sur",-40.5,-63\n', "utf-8"
    )
    options = {
        "--lake": str(tmp_path / "lake"),
        "--locations": str(tmp_path / "list.csv"),
        "--forecast-url": "https://forecast.invalid",
        "--geocoding-url": "https://geocoding.invalid",
        "--date": "2024-07-01",
    }
    assert (
        cli.main(["extract", *[arg for pair in options.items() for arg in pair]]) == 0
    )
    lake = Lake(spark, options["--lake"])
    assert rows_of(lake.raw_hours.read(), "ciudad", "time") == [
        ("Año, Sur", "2024-07-01T00:00")
    ]
    assert rows_of(lake.raw_metadata.read(), "ciudad_nombre", "geo_id") == [
        ("Año, Sur", 4)
    ]
    assert rows_of(metadata_join_audit(spark, lake.root), "state") == [("matched",)]
    assert rows_of(run_audit(spark, lake.root), "accepted", "n_answers") == [(True, 1)]


def test_audit_runs_after_streaming_ingest(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    lake_dir = str(tmp_path / "lake")
    make_df(
        spark,
        [make_forecast_response(1), make_forecast_response(2)],
        FORECAST_RESPONSES,
    ).write.parquet(input_dir)
    assert cli.main(["stream", "ingest", "--inbox", input_dir, "--lake", lake_dir]) == 0
    assert cli.main(["audit", "--lake", lake_dir]) == 0
    assert "|duplicates_removed|2 " in capsys.readouterr().out


def test_queries_can_be_listed_and_run(awkward_dir, capsys):
    assert cli.main(["queries"]) == 0
    assert "row_audit" in capsys.readouterr().out
    assert cli.main(["query", "row_audit", "--data", awkward_dir]) == 0
    assert "duplicates_removed" in capsys.readouterr().out
