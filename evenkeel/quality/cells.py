"""Cast manually entered values to numbers and dates, and normalize facet values."""

import unicodedata
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    first,
    lit,
    lower,
    pandas_udf,
    size,
    when,
)

from evenkeel.config import FACETS
from evenkeel.functions.cells import as_date, as_number, as_timestamp
from evenkeel.functions.columns import text_columns
from evenkeel.functions.names import trim_white_space
from evenkeel.operators import casting
from evenkeel.operators.reshape import unpivot_columns
from evenkeel.operators.skew import lookup_join
from evenkeel.operators.views import VIEW_ID, Views, to_views_df
from evenkeel.sources.tables import read_responses, read_survey_tables
from evenkeel.workspace import (
    run_concurrently,
    materialize,
    new_output_path,
    create_small_dataframe,
    store,
)


def count_distinct_cells(
    tables: Iterable[DataFrame], column_selector: Callable[[DataFrame], Sequence[str]]
) -> DataFrame:
    """Return ``column_name``, ``cell`` and ``n_rows`` per distinct value of the selected columns.

    Aggregating first lets callers parse each distinct string once instead of once per row.
    """
    cell_dfs = [
        unpivot_columns(df, column_selector(df), "column_name", "cell")
        for df in tables
        if column_selector(df)
    ]
    return (
        reduce(DataFrame.union, cell_dfs)
        .groupBy("column_name", "cell")
        .agg(count("*").alias("n_rows"))
    )


def _numeric_text_columns(table: DataFrame) -> list[str]:
    return [
        name
        for name, target_type in casting.get_columns_to_cast(table).items()
        if target_type == "double"
    ]


def _temporal_text_columns(table: DataFrame) -> list[str]:
    return [name for name in text_columns(table) if casting.has_temporal_hint(name)]


def _text_facet_columns(table: DataFrame) -> list[str]:
    return [name for name in text_columns(table) if name in FACETS]


def _normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC with a pandas UDF, as Spark has no built-in for it."""
    nfc_udf = pandas_udf(
        lambda values: values.map(partial(unicodedata.normalize, "NFC")), "string"
    )
    return nfc_udf(text)


def _normalize_category(column_name: str) -> Column:
    """Build a category key that ignores case, surrounding whitespace and Unicode form."""
    return lower(trim_white_space(_normalize_nfc(col(column_name)))).alias("category")


def _categorize_spellings(table: DataFrame) -> DataFrame:
    counts_df = count_distinct_cells([table], _text_facet_columns).toDF(
        "facet", "value", "n_rows"
    )
    most_frequent = first("value").over(
        Window.partitionBy("facet", "category").orderBy(desc("n_rows"), "value")
    )
    categorized_df = counts_df.select("*", _normalize_category("value"))
    return categorized_df.withColumn(
        "canonical", when(col("category") != "", most_frequent)
    )


def build_spelling_map(table: DataFrame) -> DataFrame:
    """Map each text facet value to its most frequent variant, ignoring case, surrounding whitespace
    and Unicode form. Ties go to the value that sorts first; blank values map to null.
    """
    return _categorize_spellings(table).select("facet", "value", "canonical", "n_rows")


class FacetNormalizer:
    """Replace text facet values with the canonical spellings derived from a table."""

    def __init__(self, table: DataFrame):
        self._facets = _text_facet_columns(table)
        self._known = (
            materialize(_categorize_spellings(table)) if self._facets else None
        )

    def of_rows(self, df: DataFrame) -> DataFrame:
        for facet in self._facets:
            lookup_df = self._known.where(col("facet") == facet)
            mapped_df = lookup_join(
                df, lookup_df.select(col("value").alias(facet), "canonical"), [facet]
            )
            df = mapped_df.withColumn(facet, col("canonical")).drop("canonical")
        return df

    def of_views(self, views: Views) -> Views:
        """Normalize the views' filter values. Unknown values become null and match no rows."""
        if not self._facets:
            return views
        views = to_views_df(self._known.sparkSession, views)
        facets = [facet for facet in self._facets if facet in views.columns]
        if not facets:
            return views
        cast_df = views.withColumns(
            {facet: col(facet).cast("array<string>") for facet in facets}
        )
        filters_df = unpivot_columns(cast_df, facets, "facet", "chosen", keep=[VIEW_ID])
        values_df = filters_df.withColumn("chosen", explode(array_compact("chosen")))
        lookup_df = self._known.select("facet", "category", "canonical").distinct()
        mapped_df = lookup_join(
            values_df.select("*", _normalize_category("chosen")),
            lookup_df,
            ["facet", "category"],
        )
        canonical_by_facet = {
            facet: when(col("facet") == facet, col("canonical")) for facet in facets
        }
        agg_exprs = (
            collect_set(value).alias(f"_{facet}")
            for facet, value in canonical_by_facet.items()
        )
        normalized_df = mapped_df.groupBy(VIEW_ID).agg(*agg_exprs)
        # Append a null so that a filter list never becomes empty, which would select all rows.
        null_array = array(lit(None).cast("string"))
        replacements = {
            facet: when(
                size(facet) > 0, concat(coalesce(f"_{facet}", null_array), null_array)
            )
            for facet in facets
        }
        joined_df = views.join(normalized_df, VIEW_ID, "left")
        return materialize(joined_df.withColumns(replacements).select(views.columns))


def convert_tables(tables: Mapping[str, DataFrame], output_path: str) -> DataFrame:
    """Apply lossless casts, write each table under ``output_path`` and return the type decisions."""

    def convert_table(name: str) -> list[tuple]:
        decisions = casting.decide_types(tables[name])
        store(casting.apply_types(tables[name], decisions), f"{output_path}/{name}")
        return [(name, *decision) for decision in decisions]

    spark = next(iter(tables.values())).sparkSession
    decisions_by_table = run_concurrently(
        spark, *[partial(convert_table, name) for name in tables]
    )
    rows = [row for table_decisions in decisions_by_table for row in table_decisions]
    return create_small_dataframe(
        spark,
        rows,
        "table_name string, column_name string, "
        "n_values bigint, n_numeric bigint, n_temporal bigint, target_type string",
    )


def cast_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct value of the numeric text columns. Unparseable values yield null."""
    counts_df = count_distinct_cells(
        read_survey_tables(spark, data_dir).values(), _numeric_text_columns
    )
    return counts_df.select(
        "column_name", "cell", as_number("cell").alias("value"), "n_rows"
    )


def cast_temporal_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct value of text columns with date or time names as a timestamp and date."""
    counts_df = count_distinct_cells(
        read_survey_tables(spark, data_dir).values(), _temporal_text_columns
    )
    timestamp_col = as_timestamp("cell").alias("as_timestamp")
    date_col = as_date("cell").alias("as_date")
    return counts_df.select("column_name", "cell", timestamp_col, date_col, "n_rows")


def auto_cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text columns of both raw tables where lossless, and report the type decisions."""
    return convert_tables(
        read_survey_tables(spark, data_dir), new_output_path(spark, "converted")
    )


def harmonize_facet_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map facet values to canonical spellings so that each category has one filter option."""
    return build_spelling_map(read_responses(spark, data_dir))
