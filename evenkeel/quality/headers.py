"""Header normalization, join key detection and schema drift for landing and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    get,
    posexplode,
    sort_array,
    struct,
    when,
)

from evenkeel.config import (
    FACETS,
    LEVEL_COLUMN,
    MEAN_ALIASES,
    PRIMARY_FILE,
    REQUIRED_FILES,
    SECONDARY_FILE,
)
from evenkeel.functions.names import (
    LIGHT_NORMALIZER,
    STANDARD_NORMALIZER,
    NameNormalizer,
    unique_names_array,
)
from evenkeel.operators.enrich import common_join_keys
from evenkeel.sources.csv_documents import CsvDocuments
from evenkeel.sources.landing import file_key, is_top_level_csv
from evenkeel.sources.tables import read_landing, read_sessions


def parse_header_columns(
    documents: CsvDocuments, normalizer: NameNormalizer, unique: bool = False
) -> DataFrame:
    """Return ``position``, ``header``, ``column_name`` and ``is_first`` for each header field.

    ``is_first`` is false where an earlier column of the file has the same name.
    """
    names = normalizer.of_array("header")
    headers_df = documents.headers().withColumn(
        "names", unique_names_array(names) if unique else names
    )
    fields_df = headers_df.select(
        "*", posexplode(arrays_zip("header", "names")).alias("index", "field")
    )
    position = col("index") + 1
    name = col("field.names")
    return fields_df.withColumns(
        {
            "position": position,
            "header": col("field.header"),
            "column_name": name,
            "is_first": array_position("names", name) == position,
        }
    ).drop("names", "index", "field")


def _filter_required_files(landing_df: DataFrame) -> DataFrame:
    return landing_df.withColumn("file_key", file_key()).filter(
        col("file_key").isin(*REQUIRED_FILES)
    )


def detect_join_keys(landing_df: DataFrame) -> DataFrame:
    """Return the join key and column name collisions for each drop that has both files."""
    headers_df = CsvDocuments(
        _filter_required_files(landing_df), ["drop_id", "file_key", "file_path"]
    ).headers()
    file_struct = struct(
        "file_path", STANDARD_NORMALIZER.of_array("header").alias("names")
    )
    drops_df = headers_df.groupBy("drop_id").agg(
        F.min(when(col("file_key") == PRIMARY_FILE, file_struct))["names"].alias(
            "primary"
        ),
        F.min(when(col("file_key") == SECONDARY_FILE, file_struct))["names"].alias(
            "secondary"
        ),
    )
    primary = col("primary")
    secondary = col("secondary")
    join_key = col("join_key")
    keyed_df = (
        drops_df.filter(primary.isNotNull() & secondary.isNotNull())
        .withColumn("shared_keys", common_join_keys(primary, secondary))
        .withColumn("join_key", get("shared_keys", 0))
    )
    mode = (
        when(join_key.isNull(), "passthrough")
        .when(join_key == LEVEL_COLUMN, "measure")
        .otherwise("id")
    )
    collisions = F.filter(
        array_intersect(primary, secondary), lambda name: name != join_key
    )
    return keyed_df.select(
        "drop_id",
        "join_key",
        mode.alias("mode"),
        "shared_keys",
        sort_array(collisions).alias("clashes"),
    )


def detect_header_drift(landing_df: DataFrame) -> DataFrame:
    """Report file counts, header variants and first/last seen times per required file and column."""
    files_df = _filter_required_files(landing_df)
    columns_df = parse_header_columns(
        CsvDocuments(files_df, ["file_id", "file_key", "modified_at"]),
        STANDARD_NORMALIZER,
    )
    stats_df = columns_df.groupBy("file_key", "column_name").agg(
        count_if("is_first").alias("n_files"),
        sort_array(collect_set("header")).alias("spellings"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
    totals_df = files_df.groupBy("file_key").agg(count("*").alias("n_all"))
    return stats_df.join(totals_df, "file_key").select(
        "file_key",
        "column_name",
        "n_files",
        (col("n_all") - col("n_files")).alias("n_lacking"),
        "spellings",
        "first_seen",
        "last_seen",
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field of the landing files to a standard name, unique within its file."""
    documents = CsvDocuments(
        read_landing(spark, data_dir).filter(is_top_level_csv()), ["file_id"]
    )
    return parse_header_columns(documents, STANDARD_NORMALIZER, unique=True).select(
        "file_id", "position", "header", "column_name"
    )


def normalize_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded column's dashboard name and its role (facet or measure), if any."""
    uploads_df = read_sessions(spark, data_dir).filter(col("content").isNotNull())
    columns_df = parse_header_columns(
        CsvDocuments(uploads_df, ["session_id"], multiline=True), LIGHT_NORMALIZER
    )
    name = when(col("is_first"), col("column_name"))
    role = when(name.isin(*FACETS), "facet").when(name.isin(*MEAN_ALIASES), "measure")
    return columns_df.select(
        "session_id", "position", "header", "column_name", role.alias("role")
    )


def discover_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the join key for each drop's two files using only their headers."""
    return detect_join_keys(read_landing(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift over time, since renaming a column disables the feature that uses it."""
    return detect_header_drift(read_landing(spark, data_dir))
