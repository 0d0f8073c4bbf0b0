"""Column name normalization, type inference and casting that preserves unparseable input."""

from collections.abc import Collection, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    when,
)

from evenkeel.config import FACETS, MANUAL_ENTRY_TYPES, MEASURES, TEMPORAL_HINTS
from evenkeel.functions import cells
from evenkeel.functions.columns import named, text_columns
from evenkeel.functions.names import STANDARD_NORMALIZER, NameNormalizer, unique_names

TEXT_SUFFIX = "_text"


def normalize_column_names(
    df: DataFrame, normalizer: NameNormalizer = STANDARD_NORMALIZER
) -> DataFrame:
    """Normalize all column names, numbering any that collide."""
    return df.toDF(*unique_names(normalizer.of_text(name) for name in df.columns))


def has_temporal_hint(name: str) -> bool:
    return any(hint in name for hint in TEMPORAL_HINTS)


def get_columns_to_cast(
    df: DataFrame, types: Mapping[str, str] = MANUAL_ENTRY_TYPES
) -> dict[str, str]:
    """Map each string column declared in ``types`` to its target type, in schema order."""
    return {name: types[name] for name in text_columns(df) if name in types}


def cast_preserving_invalid(
    df: DataFrame, types: Mapping[str, str] = MANUAL_ENTRY_TYPES
) -> DataFrame:
    """Cast the declared string columns, moving unparseable values to a ``_text`` column."""
    parsed_columns = {
        name: cells.PARSERS[target_type](name)
        for name, target_type in get_columns_to_cast(df, types).items()
    }
    output_names = unique_names(
        [*df.columns, *(name + TEXT_SUFFIX for name in parsed_columns)]
    )
    invalid_values = [
        when(value.isNull(), named(name)) for name, value in parsed_columns.items()
    ]
    return df.withColumns(
        parsed_columns | dict(zip(output_names[len(df.columns) :], invalid_values))
    )


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot string columns into non-null ``cell`` values with their column's ``position``.

    In long format a single expression checks every column, so query planning cost does not grow
    with the number of columns.
    """
    row_values = array(*map(named, columns)).cast("array<string>")
    return df.select(posexplode(row_values).alias("position", "cell")).filter(
        col("cell").isNotNull()
    )


def infer_types(
    df: DataFrame,
    exclude: Collection[str] = (),
    keep_codes: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Cast each string column of a CSV file to the narrowest type that fits all of its values.

    With ``keep_codes``, a zero-padded number such as ``01`` is treated as a code and its column
    stays a string, so it remains distinct from ``1``. In facet columns, the same applies to
    trailing zeros, as in ``7.10``. Response measures are never treated as codes. With ``strict``,
    manually entered forms such as ``+4`` and ``.5`` are not considered numeric.
    """
    columns = [name for name in text_columns(df) if name not in exclude]
    if not columns:
        return df
    code_positions = [
        i for i, name in enumerate(columns) if keep_codes and name not in MEASURES
    ]
    facet_positions = [i for i in code_positions if columns[i] in FACETS]
    is_code = col("position").isin(code_positions) & cells.is_zero_padded("cell")
    is_code |= col("position").isin(facet_positions) & col("cell").rlike(r"\.[0-9]+0\z")
    cell_mask = when(is_code, 0).otherwise(
        cells.compatible_type_mask("cell", exported=True, strict=strict)
    )
    column_mask = bit_and(cell_mask).alias("types")
    masks_df = _cells(df, columns).groupBy("position").agg(column_mask)
    inferred_types = masks_df.select(
        "position", cells.narrowest_type(col("types"))
    ).collect()
    return df.withColumns(
        {
            columns[position]: named(columns[position]).try_cast(
                "timestamp_ntz" if target_type == "timestamp" else target_type
            )
            for position, target_type in inferred_types
        }
    )


class TypeDecision(NamedTuple):
    column_name: str
    n_values: int = 0
    n_numeric: int = 0
    n_temporal: int = 0
    target_type: str = "string"


def decide_types(df: DataFrame, exclude: Collection[str] = ()) -> list[TypeDecision]:
    """Choose a lossless target type for each string column in a single pass.

    Date and timestamp types are considered only for columns whose name has a temporal hint.
    """
    columns = [name for name in text_columns(df) if name not in exclude]
    has_hint = col("position").isin(
        [i for i, name in enumerate(columns) if has_temporal_hint(name)]
    )
    parsed_df = _cells(df, columns).withColumn(
        "moment", when(has_hint, cells.as_timestamp("cell"))
    )
    timestamp = col("moment")
    n_values = count("*")
    n_numeric = count_if(cells.is_number("cell"))
    n_temporal = count(timestamp)
    target_type = (
        when(n_numeric == n_values, "double")
        .when(
            count_if(timestamp == timestamp.cast("date").cast("timestamp_ntz"))
            == n_values,
            "date",
        )
        .when(n_temporal == n_values, "timestamp")
        .otherwise("string")
    )
    stats_rows = (
        parsed_df.groupBy("position")
        .agg(n_values, n_numeric, n_temporal, target_type)
        .collect()
    )
    stats_by_position = {position: stats for position, *stats in stats_rows}
    return [
        TypeDecision(name, *stats_by_position.get(i, ()))
        for i, name in enumerate(columns)
    ]


def apply_types(
    df: DataFrame,
    decisions: Sequence[TypeDecision],
    mixed: Literal["keep", "canonical"] = "keep",
) -> DataFrame:
    """Cast columns to the target types in ``decisions``.

    ``mixed='canonical'`` also normalizes the columns that remain strings, so that equal numbers
    compare equal as strings. So do equal timestamps, if the column name has a temporal hint.
    """
    converted_columns = {}
    for name, *_, target_type in decisions:
        if target_type != "string":
            converted_columns[name] = cells.PARSERS[target_type](name)
        elif mixed == "canonical":
            timestamp_exprs = (
                [cells.normalize_timestamp(name)] if has_temporal_hint(name) else []
            )
            converted_columns[name] = coalesce(
                *timestamp_exprs, cells.canonical_number(name)
            )
    return df.withColumns(converted_columns)


def auto_cast(
    df: DataFrame,
    exclude: Collection[str] = (),
    mixed: Literal["keep", "canonical"] = "keep",
) -> DataFrame:
    """Cast every string column whose values are all numbers, all dates or all timestamps."""
    return apply_types(df, decide_types(df, exclude), mixed)
