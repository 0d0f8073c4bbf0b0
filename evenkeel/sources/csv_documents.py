"""Parse CSV files stored one per row in a ``content`` column, each with its own header."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
)

from evenkeel.functions import csv_text
from evenkeel.functions.columns import null_if_empty
from evenkeel.functions.names import NameNormalizer

# Files are repartitioned in blocks of this many lines, so a single large file is parsed in parallel.
LINES_PER_BLOCK = 2000

PerFileExpr = Callable[[Column], Column]


def align_fields_to_header(fields: Column, header_width: Column) -> Column:
    """Pad or truncate a record's fields to the header width. Empty and missing fields are null."""
    padded = F.slice(
        concat(fields, array_repeat(lit(""), header_width)), 1, header_width
    )
    return transform(padded, lambda field: null_if_empty(field))


class CsvDocuments:
    """Parser for the headers, lines and records of CSV files stored in a table.

    Args:
        keep: columns passed through to every result; together they must uniquely identify a file.
        multiline: whether quoted fields may contain line breaks.
    """

    def __init__(self, table: DataFrame, keep: Sequence[str], multiline: bool = False):
        self._table = table
        self._keep = list(keep)
        self._multiline = multiline

    def headers(self) -> DataFrame:
        """Return one row per file with ``header``, the array of its unquoted header fields."""
        header_record = csv_text.extract_header_record(col("content"), self._multiline)
        raw_headers_df = self._table.select(*self._keep, header_record.alias("_first"))
        return raw_headers_df.select(
            *self._keep, csv_text.parse_header_fields(col("_first")).alias("header")
        )

    def _blocks(self, files_df: DataFrame, skip: int) -> DataFrame:
        """Split the ``_lines`` array into one or more blocks, omitting the first ``skip`` lines."""
        lines = col("_lines")
        start_offsets = sequence(
            lit(skip), greatest(size(lines) - 1, lit(skip)), lit(LINES_PER_BLOCK)
        )
        blocks = transform(
            start_offsets,
            lambda start: struct(
                start.alias("_start"),
                F.slice(lines, start + 1, LINES_PER_BLOCK).alias("_block"),
            ),
        )
        passthrough_cols = [name for name in files_df.columns if name != "_lines"]
        return files_df.select(*passthrough_cols, inline(blocks)).repartition(
            *self._keep, "_start"
        )

    def lines(self, **header_exprs: PerFileExpr) -> DataFrame:
        """Return one row per line, including empty lines, with ``line_no`` and ``line``.

        ``header_no`` is the header's line number. Each keyword argument adds a column derived from
        the file's header line.
        """
        content = col("content")
        header = col("_header")
        files_df = self._table.select(
            *self._keep,
            csv_text.lines(content).alias("_lines"),
            csv_text.extract_header_record(content).alias("_header"),
        ).withColumn("header_no", array_position("_lines", header))
        blocks_df = self._blocks(files_df, skip=0).withColumns(
            {name: expr_fn(header) for name, expr_fn in header_exprs.items()}
        )
        lines_df = blocks_df.select("*", posexplode("_block").alias("_at", "line"))
        line_no = (col("_start") + col("_at") + 1).cast("bigint").alias("line_no")
        return lines_df.select(*self._keep, *header_exprs, "header_no", line_no, "line")

    def records(
        self, keep_empty: bool = False, **header_exprs: PerFileExpr
    ) -> DataFrame:
        """Return one row per record with ``record_no`` and ``fields``, an array of unquoted fields.

        Each keyword argument adds a column derived from the file's header fields, evaluated once
        per block of lines. With ``keep_empty``, a file without records yields one row with a null
        ``record_no``.
        """
        raw_records = csv_text.records(col("content"), self._multiline)
        files_df = self._table.select(*self._keep, raw_records.alias("_lines"))
        blocks_df = self._blocks(
            files_df.withColumn("_first", get("_lines", 0)), skip=1
        )
        blocks_df = blocks_df.withColumn(
            "_header", csv_text.parse_header_fields(col("_first"))
        )
        blocks_df = blocks_df.withColumns(
            {name: expr_fn(col("_header")) for name, expr_fn in header_exprs.items()}
        )
        explode_fn = posexplode_outer if keep_empty else posexplode
        records_df = blocks_df.select("*", explode_fn("_block").alias("_at", "_record"))
        return records_df.select(
            *self._keep,
            *header_exprs,
            (col("_start") + col("_at")).cast("bigint").alias("record_no"),
            csv_text.fields(col("_record")).alias("fields"),
        )

    def columns(
        self, names: Sequence[str], normalizer: NameNormalizer, keep_empty: bool = False
    ) -> DataFrame:
        """Return one row per record with the named columns as strings, resolved by file header.

        A value is null if it is empty or its column is missing; ``has_<name>`` distinguishes the
        two cases. If several header fields normalize to the same name, the first is used.
        """

        def find_positions(header: Column) -> Column:
            normalized_header = normalizer.of_array(header)
            return transform(
                lit(list(names)),
                lambda name: array_position(normalized_header, name) - 1,
            )

        positions = {
            name: col("_positions")[index].cast("int")
            for index, name in enumerate(names)
        }
        return self.records(keep_empty, _positions=find_positions).select(
            *self._keep,
            "record_no",
            *[
                null_if_empty(get("fields", positions[name])).alias(name)
                for name in names
            ],
            *[(positions[name] >= 0).alias(f"has_{name}") for name in names],
        )
