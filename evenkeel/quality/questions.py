"""Suggest standard names for columns with free-form headers, such as whole survey questions.

Jobs resolve columns by name, so a header like ``How tense did you feel this week?`` silently
disables bucketing for its file. Files that do use the standard name serve as reference data. Among
files of the same name, a header is a likely match for a standard column if

* their value distributions are similar,
* they never occur in the same file, although the standard column is otherwise common, and
* the header mentions the standard name, which compensates for weak evidence on the other two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    size,
    split,
    sqrt,
    when,
)

from evenkeel.config import BUCKET_COLUMN, FACETS, JOIN_KEYS, LEVEL_COLUMN, MEAN_ALIASES
from evenkeel.functions.cells import as_number
from evenkeel.functions.names import STANDARD_NORMALIZER, trim_white_space
from evenkeel.operators.reshape import top_n_per_group
from evenkeel.operators.skew import lookup_join
from evenkeel.sources.csv_documents import CsvDocuments
from evenkeel.sources.landing import is_top_level_csv, standard_file_name
from evenkeel.sources.tables import read_landing
from evenkeel.workspace import run_concurrently, materialize

ROLES = (
    dict.fromkeys(JOIN_KEYS, "key")
    | dict.fromkeys(MEAN_ALIASES, "measure")
    | {facet: "facet" for facet in FACETS if facet != BUCKET_COLUMN}
    | {LEVEL_COLUMN: "level"}
)
MIN_SCORE = 0.6

# Score for a header that contains every word of a standard name when there is no reference data.
_NAME_ONLY_WEIGHT = 0.8
_MAX_LABEL_LENGTH = 30
_COLUMN_KEYS = ["file_name", "column_name"]


def _classify_cell(text: Column) -> Column:
    """Classify a value: small numbers by floor, large numbers and codes by length, labels as is."""
    number = as_number(text)
    return (
        when(
            F.abs(number) < 100,
            concat(
                floor(number).cast("string"), when(number % 1 != 0, "+").otherwise("")
            ),
        )
        .when(number.isNotNull(), concat(lit("digits:"), length(text).cast("string")))
        .when(length(text) > _MAX_LABEL_LENGTH, "long text")
        .when(text.rlike("[0-9]"), concat(lit("code:"), length(text).cast("string")))
        .otherwise(text)
    )


def _count_cell_classes(documents: CsvDocuments) -> DataFrame:
    """Count non-empty cells per file name, column name and cell class."""
    records_df = documents.records(names=STANDARD_NORMALIZER.of_array)
    columns_df = records_df.select(
        "file_name", "fields", posexplode("names").alias("index", "column_name")
    )
    fields_df = columns_df.withColumn("field", get("fields", col("index"))).filter(
        "field != ''"
    )
    counts_df = fields_df.groupBy(*_COLUMN_KEYS, "field").agg(count("*").alias("n"))
    normalized_df = counts_df.withColumn("text", lower(trim_white_space("field")))
    classified_df = normalized_df.select(
        *_COLUMN_KEYS, _classify_cell(col("text")).alias("cell_class"), "n"
    )
    return classified_df.groupBy(*_COLUMN_KEYS, "cell_class").agg(F.sum("n").alias("n"))


def _compute_similarity(counts_df: DataFrame) -> DataFrame:
    """Compute the Bhattacharyya coefficient (0 to 1) between each column and standard column."""
    totals_df = counts_df.groupBy(*_COLUMN_KEYS).agg(F.sum("n").alias("total"))
    shares_df = lookup_join(counts_df, totals_df, _COLUMN_KEYS).withColumn(
        "share", col("n") / col("total")
    )
    reference_df = shares_df.filter(col("column_name").isin(*ROLES)).select(
        "file_name",
        "cell_class",
        col("column_name").alias("suggested_name"),
        col("share").alias("role_share"),
    )
    coefficient = F.sum(sqrt(col("share") * col("role_share")))
    return (
        shares_df.join(reference_df, ["file_name", "cell_class"])
        .groupBy(*_COLUMN_KEYS, "suggested_name")
        .agg(coefficient.alias("likeness"))
    )


def _score_columns(columns_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Score each free-form column against each standard name, across files of the same name."""
    candidate = col("suggested_name")
    names = col("names")
    candidates_df = columns_df.withColumn("suggested_name", explode(lit(list(ROLES))))
    has_candidate = array_contains(names, candidate).cast("int")
    prevalence_df = (
        candidates_df.filter("position = 1")
        .groupBy("file_name", "suggested_name")
        .agg(avg(has_candidate).alias("prevalence"))
    )
    # A header like Age_2 alongside Age is a duplicate column, not a separate question.
    base_name = regexp_replace("column_name", r"_[0-9]+\z", "")
    is_duplicate = (base_name != col("column_name")) & array_contains(names, base_name)
    free_form_df = candidates_df.filter(
        ~col("column_name").isin(*ROLES) & ~is_duplicate
    )
    pairs_df = free_form_df.groupBy(*_COLUMN_KEYS, "suggested_name").agg(
        count("*").alias("n_files"), avg(1 - has_candidate).alias("apart")
    )
    features_df = lookup_join(
        pairs_df, prevalence_df, ["file_name", "suggested_name"]
    ).join(_compute_similarity(counts_df), [*_COLUMN_KEYS, "suggested_name"], "left")

    candidate_words = split(candidate, "_")
    header_words = split("column_name", r"[^\p{L}\p{N}]+")
    word_overlap = size(array_intersect(candidate_words, header_words)) / size(
        candidate_words
    )
    prob_no_cooccurrence = F.pow(1 - col("prevalence"), col("n_files"))
    similarity = F.pow(coalesce("likeness", lit(0.0)), 1 - word_overlap / 2)
    reference_score = similarity * (1 - prob_no_cooccurrence * (1 - word_overlap))
    base_score = when(col("prevalence") > 0, reference_score).otherwise(
        _NAME_ONLY_WEIGHT * word_overlap
    )
    return features_df.select(
        *_COLUMN_KEYS,
        "suggested_name",
        F.round(base_score * col("apart") ** 2, 6).alias("score")
    )


def suggest_column_names(
    landing_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return a suggested standard name and score for each file's free-form columns that match one.

    A name is suggested at most once per file, and never for a file that already has it.
    """
    files_df = landing_df.filter(is_top_level_csv()).withColumn(
        "file_name", standard_file_name()
    )
    documents = CsvDocuments(files_df, ["file_id", "file_name"])
    headers_df = documents.headers().withColumn(
        "names", STANDARD_NORMALIZER.of_array("header")
    )
    fields_df = headers_df.select(
        "file_id", "file_name", "names", posexplode("header").alias("index", "header")
    )
    named_fields_df = fields_df.withColumns(
        {"position": col("index") + 1, "column_name": get("names", col("index"))}
    )
    columns_df, counts_df = run_concurrently(
        landing_df.sparkSession,
        lambda: materialize(named_fields_df),
        lambda: materialize(_count_cell_classes(documents)),
    )

    matches_df = _score_columns(columns_df, counts_df).filter(col("score") >= min_score)
    best_matches_df = top_n_per_group(
        matches_df, _COLUMN_KEYS, [desc("score"), col("suggested_name")], 1, "_rank"
    )
    candidates_df = lookup_join(
        columns_df, materialize(best_matches_df), _COLUMN_KEYS
    ).filter(~array_contains("names", col("suggested_name")))
    suggestions_df = top_n_per_group(
        candidates_df,
        ["file_id", "suggested_name"],
        [desc("score"), col("position")],
        1,
        "_rank",
    )
    role_map = map_from_arrays(lit(list(ROLES)), lit(list(ROLES.values())))
    role = role_map[col("suggested_name")]
    return suggestions_df.select(
        "file_id", "position", "header", "suggested_name", role.alias("role"), "score"
    )


def map_question_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest which free-form columns hold a file's stress level, join key, facets or measures."""
    return suggest_column_names(read_landing(spark, data_dir))
