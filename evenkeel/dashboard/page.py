"""Dashboard page data (metrics, charts, filter options and preview) for any number of views."""

from collections.abc import Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from evenkeel.config import (
    BUCKET_COLUMN,
    BUCKET_LABELS,
    FACETS,
    LEVEL_COLUMN,
    MEAN_ALIASES,
    PREVIEW_ROWS,
)
from evenkeel.functions.aggregates import (
    partial_mean_aggs,
    finalize_mean,
    merge_partial_means,
)
from evenkeel.functions.cells import as_number
from evenkeel.functions.columns import named, numeric_columns, text_columns
from evenkeel.operators.buckets import add_buckets
from evenkeel.operators.dedup import select_distinct_rows, count_distinct_rows_per_key
from evenkeel.operators.enrich import find_join_key
from evenkeel.operators.facets import filter_by_facets, facet_options
from evenkeel.operators.histograms import compute_histograms
from evenkeel.operators.reshape import top_n_per_group
from evenkeel.operators.skew import lookup_join
from evenkeel.operators.views import (
    VIEW_ID,
    Selection,
    ViewIndex,
    Views,
    get_shared_facets,
    to_views_df,
)
from evenkeel.quality.cells import FacetNormalizer
from evenkeel.sources.tables import read_profiles, read_responses, read_views
from evenkeel.workspace import run_concurrently, materialize, new_output_path, store

# Maps each facet to the saved-view column that holds its selected values.
VIEW_COLUMNS = {
    "gender": "genders",
    "department": "departments",
    "class": "classes",
    "year": "years",
    "course": "courses",
    "stress_bucket": "buckets",
}
PREVIEW_ORDER = ("record_id", "received_at", "student_id", "stress_level")

# Default selection for ``facet_filter_rows``.
EARLY_YEARS_SELECTION: Selection = {
    "gender": ["female", "non-binary"],
    "department": [
        "Engineering",
        "Nursing",
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}tudes Romanes",
    ],
    "class": [],
    "year": [1, 2],
    "course": None,
    "stress_bucket": ["high"],
}


def saved_views(views: DataFrame) -> DataFrame:
    """Convert saved selections to a views table by renaming each array column to its facet."""
    facet_cols = (
        col(column).alias(facet)
        for facet, column in VIEW_COLUMNS.items()
        if column in views.columns
    )
    return views.select(VIEW_ID, *facet_cols)


class Dashboard:
    """Computes dashboard data for multiple filtered views of one table.

    Outputs that depend on a missing column are omitted. String-typed measures, such as those in
    an upload with a malformed value, are parsed as numbers and non-numeric values are ignored.

    Args:
        master: Source table. Each page section scans it, so it should be materialized or cached.
        weight: Column holding the number of identical rows that each row represents.
    """

    def __init__(self, master: DataFrame, views: Views, weight: str | None = None):
        self._master = master.withColumns(
            {
                name: as_number(name)
                for name in text_columns(master)
                if name in MEAN_ALIASES
            }
        )
        self._views = to_views_df(master.sparkSession, views)
        self._weight = weight
        self._facets = get_shared_facets(master, self._views)
        self._index, self._indexing = None, Lock()

    def _by_view(self, df: DataFrame) -> DataFrame:
        """Join master-derived rows to their matching views. All page sections share one index."""

        def build_index() -> None:
            with self._indexing:
                self._index = self._index or ViewIndex(self._views, self._master)

        materialized_df, _ = run_concurrently(
            df.sparkSession, partial(materialize, df), build_index
        )
        return self._index.match(materialized_df)

    def _cells(self, measures: Sequence[str], chart_cols: Sequence[str]) -> DataFrame:
        """Compute row counts and partial means per view and chart value, the basis of all metrics.

        Rows are pre-aggregated by the facet and chart columns, so the work per view scales with
        the number of distinct combinations rather than the number of rows.
        """
        available_chart_cols = [
            name for name in chart_cols if name in self._master.columns
        ]
        weight = named(self._weight) if self._weight else lit(1)
        partial_aggs = [
            agg for name in measures for agg in partial_mean_aggs(name, weight)
        ]
        group_cols = dict.fromkeys([*self._facets, *available_chart_cols])
        preaggregated_df = self._master.groupBy(*map(named, group_cols)).agg(
            F.sum(weight).alias("n"), *partial_aggs
        )
        grouped = self._by_view(preaggregated_df).groupBy(
            "view_id", *available_chart_cols
        )
        merge_aggs = [agg for name in measures for agg in merge_partial_means(name)]
        return materialize(grouped.agg(F.sum("n").alias("n"), *merge_aggs))

    def metrics(self, with_histogram: bool = True) -> DataFrame:
        """Compute ``n_rows``, means, bucket counts and the stress ``histogram`` for each view."""
        measures = [
            name for name in MEAN_ALIASES if name in numeric_columns(self._master)
        ]
        partials_df = self._cells(
            measures,
            [LEVEL_COLUMN, BUCKET_COLUMN] if with_histogram else [BUCKET_COLUMN],
        )
        labels = sorted(BUCKET_LABELS) if BUCKET_COLUMN in partials_df.columns else []
        bucket_counts = {
            f"n_{label}": when(col(BUCKET_COLUMN) == label, col("n"))
            for label in labels
        }
        totals_df = partials_df.groupBy("view_id").agg(
            F.sum("n").alias("n_rows"),
            *[finalize_mean(name).alias(MEAN_ALIASES[name]) for name in measures],
            *[
                F.sum(count_col).alias(name)
                for name, count_col in bucket_counts.items()
            ],
        )
        view_ids_df = self._views.select("view_id")
        metrics_df = view_ids_df.join(totals_df, "view_id", "left").fillna(
            0, ["n_rows", *bucket_counts]
        )
        if LEVEL_COLUMN not in measures or not with_histogram:
            return metrics_df
        histograms_df = compute_histograms(
            partials_df, "view_id", LEVEL_COLUMN, weight="n"
        ).select("view_id", "histogram")
        joined_df = metrics_df.join(histograms_df, "view_id", "left")
        return joined_df.withColumn("histogram", coalesce("histogram", array()))

    def options(self) -> DataFrame:
        """Return the available filter options for each view."""
        return facet_options(self._master, self._views)

    def preview(
        self, order_by: Sequence[str] = PREVIEW_ORDER, limit: int = PREVIEW_ROWS
    ) -> DataFrame:
        """Return each view's first rows, sorted by the available ``order_by`` columns, nulls last.

        Only the top rows of each facet combination can qualify, so only those are joined to views.
        """
        sort_cols = [
            name for name in order_by if name in self._master.columns
        ] or self._master.columns
        sort_order = [named(name).asc_nulls_last() for name in sort_cols]
        candidates_df = top_n_per_group(
            self._master, self._facets, sort_order, limit, "_position"
        )
        preview_df = top_n_per_group(
            self._by_view(candidates_df), ["view_id"], sort_order, limit, "_position"
        )
        if self._weight:
            copy_indices = sequence(lit(1), least(named(self._weight), lit(limit)))
            exploded_df = preview_df.withColumn(self._weight, explode(copy_indices))
            preview_df = top_n_per_group(
                exploded_df, ["view_id"], [col("_position")], limit, "_position"
            )
        output_cols = [
            named(name) for name in self._master.columns if name != self._weight
        ]
        return preview_df.select(
            "view_id", col("_position").alias("position"), *output_cols
        )

    def publish(self, output_dir: str) -> dict[str, DataFrame]:
        """Write ``metrics``, ``options`` and ``preview`` under ``output_dir`` and return them."""
        section_builders = {
            "metrics": self.metrics,
            "options": self.options,
            "preview": self.preview,
        }

        def write_section(name: str) -> DataFrame:
            return store(section_builders[name](), f"{output_dir}/{name}")

        written_dfs = run_concurrently(
            self._master.sparkSession,
            *[partial(write_section, name) for name in section_builders],
        )
        return dict(zip(section_builders, written_dfs))


def _distinct_responses(responses: DataFrame, *extra_cols: str | None) -> DataFrame:
    """Deduplicate responses and select the facet, level and extra columns that are present."""
    requested_cols = dict.fromkeys([*FACETS, LEVEL_COLUMN, *extra_cols])
    return select_distinct_rows(
        responses, *[name for name in requested_cols if name in responses.columns]
    )


def master_dashboard(
    responses: DataFrame, profiles: DataFrame, views: Views, harmonized: bool = False
) -> Dashboard:
    """Build a dashboard on the master table of responses and profiles, loaded once for all views.

    The page shows only response columns, so a response with multiple assessments is stored once
    and weighted by its assessment count. If ``harmonized``, string facets in both the master table
    and the views are normalized to canonical spellings, so a filter matches all of its variants.
    """
    join_key = find_join_key(responses, profiles)
    deduped_df = _distinct_responses(responses, *MEAN_ALIASES, *PREVIEW_ORDER, join_key)
    if harmonized:
        normalizer = FacetNormalizer(responses)
        deduped_df = normalizer.of_rows(deduped_df)
        views = normalizer.of_views(views)
    if join_key is None:
        return Dashboard(add_buckets(materialize(deduped_df)), views)
    assessment_counts_df = count_distinct_rows_per_key(
        profiles, join_key, "master_rows"
    )
    master = lookup_join(
        deduped_df, assessment_counts_df, [join_key], left_keys=responses
    ).fillna(1, "master_rows")
    return Dashboard(add_buckets(materialize(master)), views, weight="master_rows")


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full dashboard page for each saved view and return its metrics and chart data."""
    views = saved_views(read_views(spark, data_dir))
    dashboard = master_dashboard(
        read_responses(spark, data_dir), read_profiles(spark, data_dir), views
    )
    return dashboard.publish(new_output_path(spark, "dashboard"))["metrics"]


def harmonized_dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved view's page with normalized facet values and return its metrics."""
    responses = read_responses(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    views = saved_views(read_views(spark, data_dir))
    dashboard = master_dashboard(responses, profiles, views, harmonized=True)
    return dashboard.publish(new_output_path(spark, "dashboard"))["metrics"]


def facet_options_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cascading filter options per saved view, each narrowed by the filters above it."""
    deduped_df = _distinct_responses(read_responses(spark, data_dir))
    combination_counts_df = materialize(
        deduped_df.groupBy(*deduped_df.columns).agg(count("*").alias("n"))
    )
    return facet_options(
        add_buckets(combination_counts_df, weight="n"),
        saved_views(read_views(spark, data_dir)),
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 200 distinct responses for each saved view."""
    deduped_df = materialize(
        _distinct_responses(read_responses(spark, data_dir), *PREVIEW_ORDER)
    )
    preview_df = Dashboard(
        add_buckets(deduped_df), saved_views(read_views(spark, data_dir))
    ).preview()
    return preview_df.select("view_id", "position", *PREVIEW_ORDER, BUCKET_COLUMN)


def facet_filter_rows(
    spark: SparkSession, data_dir: str, selection: Selection = EARLY_YEARS_SELECTION
) -> DataFrame:
    """Return the raw responses that match a filter selection, with all columns."""
    return filter_by_facets(read_responses(spark, data_dir), selection)
