"""Tests that row numbering, range splitting and table writes are unaffected by stage retries."""

import pytest

from tests.support import assert_same_table, run_sql
from veleta.plans.queries import poll_to_lake
from veleta.plans.sql import POLL_OUTCOMES, PROCESSING_RUNS
from veleta.quality.queries import metadata_history
from veleta.quality.sql import GEOCODER_HISTORY


@pytest.mark.usefixtures("shuffles_keep_getting_lost")
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(poll_to_lake, POLL_OUTCOMES, id="runs"),
        pytest.param(metadata_history, GEOCODER_HISTORY, id="ranges"),
    ],
)
def test_result_is_unchanged_after_shuffle_data_loss(
    spark, awkward_dir, query, statement
):
    assert_same_table(
        query(spark, awkward_dir).toArrow(), run_sql(statement, awkward_dir)
    )
