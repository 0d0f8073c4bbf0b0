"""Tests for materializing intermediate tables and collecting metrics during the write."""

from threading import Event

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from evenkeel import workspace


@pytest.mark.parametrize("is_reported", [True, False])
@pytest.mark.parametrize("rows, figures", [(4, [4, 6]), (0, [0, None])])
def test_materialize_returns_metrics_even_if_observation_times_out(
    spark, monkeypatch, is_reported, rows, figures
):
    if not is_reported:
        monkeypatch.setattr(workspace, "OBSERVATION_SECONDS", 0.01)
        monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    materialized_df, metrics = workspace.materialize_with_metrics(
        spark.range(rows), count("*"), F.sum("id")
    )
    assert (materialized_df.count(), metrics) == (rows, figures)
