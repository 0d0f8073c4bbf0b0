"""Match rows to any number of saved views using an inverted index.

Views are a table with a ``view_id`` and, for each facet, an array column of the same name holding
the selected values. A row matches a view if it has a selected value in every facet. Values are
compared exactly and null never matches. Null or empty arrays, and facets missing from the rows,
apply no filter.

Each view is indexed by the values of its most selective facet. Rows are joined to the index on
their own values to find candidate views, and the remaining facets are then applied as a filter.
Views are never collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from evenkeel.functions.columns import all_of, columns_of_type, named, quoted
from evenkeel.operators.skew import salted_join
from evenkeel.workspace import materialize, create_small_dataframe

VIEW_ID = "view_id"

Selection = Mapping[str, Sequence | None]
Views = DataFrame | Mapping[int, Selection]


def to_views_df(spark: SparkSession, views: Views) -> DataFrame:
    """Convert a mapping of view IDs to selections into a DataFrame. Return a DataFrame as is."""
    if isinstance(views, DataFrame):
        return views

    def to_string(value: object) -> str | None:
        is_integral = isinstance(value, float) and value.is_integer()
        return value if value is None else str(int(value) if is_integral else value)

    facets = list(
        dict.fromkeys(facet for selection in views.values() for facet in selection)
    )
    rows = [
        (view_id, *([*map(to_string, selection.get(facet) or ())] for facet in facets))
        for view_id, selection in views.items()
    ]
    facet_ddl = (f"{quoted(facet)} array<string>" for facet in facets)
    return create_small_dataframe(
        spark, rows, ", ".join([f"{VIEW_ID} bigint", *facet_ddl])
    )


def get_shared_facets(table: DataFrame, views: DataFrame) -> list[str]:
    """Return the facet columns of ``views`` that also exist in ``table``."""
    return [name for name in columns_of_type(views, ArrayType) if name in table.columns]


def selected_values(table: DataFrame, facet: str) -> Column:
    """Return a view's sorted, distinct values cast to the table's type, or null for no filter."""
    cast_values = named(facet).try_cast(ArrayType(table.schema[facet].dataType))
    return when(size(named(facet)) > 0, sort_array(array_distinct(cast_values)))


def _facet_value_hash(facet_index: int, *value: Column) -> Column:
    """Hash a facet value. Collisions are safe because matches are verified against the values."""
    return xxhash64(lit(facet_index), *value)


def _selection_column_name(facet_index: int) -> str:
    return f"_chosen_{facet_index}"


class ViewIndex:
    """A materialized inverted index from facet values to the views that select them.

    Args:
        table: the rows to match, or any table with the same values. It is scanned once to count
            value frequencies. Values that do not occur in it are not indexed.
        within: additional join key columns of the views. A view only matches rows that have the
            same values in these columns.

    Attributes:
        facets: the columns used for matching.
    """

    def __init__(self, views: Views, table: DataFrame, within: Sequence[str] = ()):
        views = to_views_df(table.sparkSession, views)
        self.facets = get_shared_facets(table, views)
        self._within = list(within)
        self._entries = materialize(self._least_common_entries(views, table))

    def _lookups(self) -> Column:
        """Explode a row into one lookup key per facet, plus the key for views with no filters."""
        keys = (
            _facet_value_hash(i, named(facet)) for i, facet in enumerate(self.facets)
        )
        return explode(array(*keys, _facet_value_hash(len(self.facets)))).alias("_key")

    def _least_common_entries(self, views: DataFrame, table: DataFrame) -> DataFrame:
        selections = [selected_values(table, facet) for facet in self.facets]

        def hash_selection(i: int) -> Column:
            return transform(
                selections[i], lambda x: when(x.isNotNull(), _facet_value_hash(i, x))
            )

        facet_keys = array(
            *map(hash_selection, range(len(selections))),
            array(_facet_value_hash(len(selections))),
        )
        keys_df = views.select(
            VIEW_ID, posexplode(facet_keys).alias("_facet", "_keys")
        ).select(VIEW_ID, "_facet", posexplode("_keys").alias("_place", "_key"))
        key_counts_df = (
            table.select(self._lookups()).groupBy("_key").agg(count("*").alias("_rows"))
        )
        view_counts_df = keys_df.join(key_counts_df, "_key", "left").repartition(
            VIEW_ID
        )
        facet_counts_df = view_counts_df.groupBy(VIEW_ID, "_facet").agg(
            F.sum("_rows").alias("_rows"),
            collect_list(when(col("_rows") > 0, struct("_place", "_key"))).alias(
                "_keys"
            ),
        )
        # A selection matching no rows has a null count, which sorts first, so the view is not indexed.
        most_selective = F.min(struct("_rows", "_facet", "_keys")).alias("_by")
        typed_views_df = views.withColumns(
            {_selection_column_name(i): values for i, values in enumerate(selections)}
        )
        entries_df = typed_views_df.join(
            facet_counts_df.groupBy(VIEW_ID).agg(most_selective), VIEW_ID
        )

        def get_filter_values(i: int) -> Column:
            """Return only the entry's own value for the indexed facet, and all values otherwise."""
            indexed_value = when(
                col("_by._facet") == i,
                F.slice(_selection_column_name(i), col("_place") + 1, 1),
            )
            return indexed_value.otherwise(col(_selection_column_name(i))).alias(
                _selection_column_name(i)
            )

        entries_df = entries_df.select("*", inline("_by._keys"))
        return entries_df.select(
            "_key",
            *self._within,
            VIEW_ID,
            *map(get_filter_values, range(len(selections))),
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Join each row to every view indexed under one of its values."""
        lookups_df = df.drop(VIEW_ID).select("*", self._lookups())
        joined_df = salted_join(lookups_df, self._entries, ["_key", *self._within])
        return joined_df.filter(isnotnull(VIEW_ID))

    def match(self, df: DataFrame) -> DataFrame:
        """Return each row once per matching view, replacing any existing ``view_id`` column."""
        selections = (col(_selection_column_name(i)) for i in range(len(self.facets)))
        is_match = all_of(
            values.isNull() | array_contains(values, named(facet))
            for values, facet in zip(selections, self.facets)
        )
        input_columns = map(named, df.drop(VIEW_ID).columns)
        return self.candidates(df).filter(is_match).select(*input_columns, VIEW_ID)


def match_rows_to_views(table: DataFrame, views: Views) -> DataFrame:
    """Return each row of a persisted table once per matching view, with that ``view_id``."""
    return ViewIndex(views, table).match(table)
