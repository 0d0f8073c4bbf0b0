"""Unpivoting and top-N-per-group selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from evenkeel.functions.columns import is_finite, named


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns of the same type into one row per non-null value, in a single scan."""
    unpivoted_df = df.unpivot(
        list(keep), [named(column) for column in columns], name_col, value_col
    )
    return unpivoted_df.filter(col(value_col).isNotNull())


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the measures into ``measure`` and ``value`` columns, keeping only finite values."""
    cast_df = df.withColumns(
        {measure: named(measure).cast("double") for measure in measures}
    )
    return unpivot_columns(cast_df, measures, "measure", "value", keep).filter(
        is_finite("value")
    )


def to_labelled_structs(
    entries: Mapping[str, Mapping[str, Column]], label_col: str
) -> Column:
    """Build a struct array for ``inline``: each entry's key as ``label_col``, then its values."""
    structs = [
        struct(
            lit(key).alias(label_col),
            *[value.alias(field) for field, value in values.items()]
        )
        for key, values in entries.items()
    ]
    return array(*structs)


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    For limits up to 1,000, each task keeps only its local top rows per group before the shuffle,
    so a large group is never sent in full to a single task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(position_col, row_number).filter(col(position_col) <= limit)
