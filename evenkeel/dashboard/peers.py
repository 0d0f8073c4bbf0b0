"""Peer-group dashboard metrics, computed with one view per student."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from evenkeel.config import MEAN_ALIASES
from evenkeel.dashboard.page import Dashboard
from evenkeel.operators.buckets import add_buckets
from evenkeel.operators.dedup import select_distinct_rows
from evenkeel.operators.views import VIEW_ID
from evenkeel.sources.tables import read_responses
from evenkeel.workspace import materialize

STUDENT_KEY = "student_id"
PEER_FACETS = ("course", "year")


def peer_metrics(
    responses: DataFrame, facets: Sequence[str] = PEER_FACETS
) -> DataFrame:
    """Compute dashboard metrics for each student, using their own facet values as filters.

    For each facet, a student's view selects every value found in their responses. Peer groups
    overlap, so a plain ``groupBy`` cannot compute this. Students with no value for one of the
    facets have no peer group and are omitted.
    """
    deduped_df = materialize(
        select_distinct_rows(responses, STUDENT_KEY, *facets, *MEAN_ALIASES)
    )
    by_student = deduped_df.dropna(subset=STUDENT_KEY).groupBy(
        col(STUDENT_KEY).alias(VIEW_ID)
    )
    selections_df = by_student.agg(
        *(collect_set(facet).alias(facet) for facet in facets)
    )
    views = materialize(
        selections_df.filter(" AND ".join(f"size({facet}) > 0" for facet in facets))
    )
    metrics_df = Dashboard(add_buckets(deduped_df.drop(STUDENT_KEY)), views).metrics(
        with_histogram=False
    )
    return metrics_df.withColumnRenamed(VIEW_ID, STUDENT_KEY)


def student_peer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for each student's peer group, defined by course and year."""
    return peer_metrics(read_responses(spark, data_dir))
