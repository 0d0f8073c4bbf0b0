"""Faceted sidebar filters: row filtering for a selection and cascading options for each view.

Selected values are combined with OR within a facet and with AND across facets. Values are compared
exactly and null never matches. A facet is ignored if it has no selected values or is missing from
the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType

from evenkeel.config import FACETS
from evenkeel.functions.columns import all_of, named, numeric_columns
from evenkeel.operators.sequences import SkewAwareWindow
from evenkeel.operators.skew import salted_join
from evenkeel.operators.views import (
    VIEW_ID,
    Selection,
    ViewIndex,
    Views,
    selected_values,
    get_shared_facets,
    to_views_df,
)
from evenkeel.workspace import run_concurrently, materialize, create_small_dataframe

_OPTIONS_SCHEMA = "view_id bigint, facet string, option string, position int"


def _build_predicates(df: DataFrame, selection: Selection) -> dict[str, Column]:
    """Build a filter predicate for each active facet."""
    predicates = {}
    for facet, selected in selection.items():
        if not selected or facet not in df.columns:
            continue
        data_type = df.schema[facet].dataType
        values = [
            (
                value
                if isinstance(value, str) == isinstance(data_type, StringType)
                else lit(value).try_cast(data_type)
            )
            for value in dict.fromkeys(selected)
        ]
        predicates[facet] = named(facet).isin(values)
    return predicates


def filter_by_facets(df: DataFrame, selection: Selection) -> DataFrame:
    """Filter rows by one selection, using literal values to allow predicate pushdown."""
    return df.filter(all_of(_build_predicates(df, selection).values()))


def _get_candidate_options(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Return each distinct ``option`` of the facet at each ``_depth``, with its parent values."""
    numeric_names = numeric_columns(df)
    option_structs = [
        struct(
            named(facet).cast("string").alias("option"),
            (named(facet) if facet in numeric_names else lit(0))
            .cast("double")
            .alias("number"),
        )
        for facet in facets
    ]
    combinations_df = df.select(*map(named, facets)).distinct()
    options_df = combinations_df.select(
        "*", posexplode(array(*option_structs)).alias("_depth", "_offer")
    )
    parent_values = (
        when(col("_depth") > i, named(facet)).alias(facet)
        for i, facet in enumerate(facets)
    )
    return (
        options_df.filter(col("_offer.option") != "")
        .select("_depth", "_offer", *parent_values)
        .distinct()
    )


def _get_parent_selections(
    df: DataFrame, views: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Return the parent facets' selections for each view and ``_depth``, keyed by their hash."""
    depths_df = views.select(
        "*", explode(lit(list(range(len(facets))))).alias("_depth")
    )
    parent_selections = [
        when(col("_depth") > i, selected_values(df, facet)).alias(facet)
        for i, facet in enumerate(facets)
        if facet in get_shared_facets(df, views)
    ]
    cascade_key = sha2(to_json(struct("_depth", *parent_selections)), 256).alias(
        "_cascade"
    )
    return depths_df.select(VIEW_ID, cascade_key, "_depth", *parent_selections)


def facet_options(
    df: DataFrame, views: Views, facets: Sequence[str] = FACETS
) -> DataFrame:
    """Return each view's filter options as ``view_id``, ``facet``, ``option`` and ``position``.

    A facet's options are its non-null, non-empty values in the rows that match its parent facets,
    those that precede it in ``facets``. Numbers sort numerically and strings by code point. Each
    parent selection is itself treated as a view and computed once for all views that share it.
    """
    facets = [facet for facet in facets if facet in df.columns]
    if not facets:
        return create_small_dataframe(df.sparkSession, [], _OPTIONS_SCHEMA)
    cascades_df = _get_parent_selections(
        df, to_views_df(df.sparkSession, views), facets
    )
    parent_views_df = (
        cascades_df.drop(VIEW_ID).withColumnRenamed("_cascade", VIEW_ID).distinct()
    )
    candidates_df, index = run_concurrently(
        df.sparkSession,
        lambda: materialize(_get_candidate_options(df, facets)),
        lambda: ViewIndex(parent_views_df, df, within=["_depth"]),
    )
    matched_df = index.match(candidates_df)
    options_df = materialize(
        matched_df.select(col(VIEW_ID).alias("_cascade"), "_offer.*").distinct()
    )
    window = SkewAwareWindow(options_df, ["_cascade"], ["number", "option"])
    ranked_df = window.running_sum(lit(1), "position", "_options")
    joined_df = salted_join(
        cascades_df.select(VIEW_ID, "_cascade", "_depth"), ranked_df, ["_cascade"]
    )
    facet = lit(facets)[col("_depth")].alias("facet")
    position = col("position").cast("int")
    return joined_df.filter(isnotnull("option")).select(
        VIEW_ID, facet, "option", position
    )
