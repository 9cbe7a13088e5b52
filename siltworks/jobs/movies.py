"""Movie jobs over a folder of input tables.

Inputs: `movie_lines` (the raw movie feed, one row per delivered line) and
`movie_files` (source documents as `file_path`, `content`).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.payloads import PARSED_MOVIE_COLUMNS, is_json_object, parse_movies
from siltworks.jobs.inputs import delivered_lines, load
from siltworks.operators.catalog import register_table, use_database
from siltworks.operators.movies import (
    CURRENT_MOVIES,
    CURRENT_VERSION_COLUMNS,
    derive_genres,
    export_lines,
    finances_by_genre,
    genre_arrays,
    genre_bridge,
    genre_catalog,
    land_documents,
    languages,
    movie_elements,
    price_history,
    read_landing,
    upsert_current_versions,
)
from siltworks.operators.records import MOVIES
from siltworks.plans import refinery as R
from siltworks.plans import catalogue
from siltworks.plans import movies as movie_plans
from siltworks.plans.movies import landed_before
from siltworks.sources.files import documents_from_table, read_raw_lines
from siltworks.sources.tables import read_table
from siltworks.workspace import Workspace


def parsed_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_movies(load(spark, input_dir, "movie_lines"))


def _elements(spark: SparkSession, input_dir: str) -> DataFrame:
    """The movie elements of the source documents whose path contains 'movie_'."""
    return movie_elements(documents_from_table(load(spark, input_dir, "movie_files")))


# --- parsing and inspection ------------------------------------------------------------

def parse_movie_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every raw movie line parsed into text fields, an integer id and two dates."""
    return parsed_lines(spark, input_dir)


def movie_completeness_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parsed rows, and those with no NULL in any of the 20 columns, in one pass."""
    complete = F.lit(True)
    for c in PARSED_MOVIE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return parsed_lines(spark, input_dir).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(complete).alias("complete_rows"))


def parsed_field_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per parsed column: all rows and the rows where it is not NULL (one scan, then unpivot)."""
    counted = parsed_lines(spark, input_dir).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(PARSED_MOVIE_COLUMNS)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(PARSED_MOVIE_COLUMNS))
    return counted.selectExpr(
        f"stack({len(PARSED_MOVIE_COLUMNS)}, {pairs}) AS (column_name, non_null)", "_rows"
    ).select("column_name", F.col("_rows").alias("rows"), "non_null")


DEFAULT_SEARCH = '"OriginalLanguage":"(fr|de)"'


def search_movie_payloads(spark: SparkSession, input_dir: str, pattern: str = DEFAULT_SEARCH) -> DataFrame:
    """Raw movie lines whose text matches a regular expression anywhere, case-sensitively."""
    lines = load(spark, input_dir, "movie_lines")
    return lines.where(F.col("value").rlike(pattern)).select("file_name", "line_no", "value")


def lookup_movie_by_id(spark: SparkSession, input_dir: str, movie_id: int | None = None) -> DataFrame:
    """Every parsed movie row with the given id (default: the smallest id present)."""
    parsed = parsed_lines(spark, input_dir)
    if movie_id is None:
        movie_id = parsed.agg(F.min("movie_id")).first()[0]
    return parsed.where(F.col("movie_id") == F.lit(movie_id)).select(
        "value", "movie_id", "Title", "Price", "UpdatedDate")


def distinct_parsed_movies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct parsed movie rows; lines are deduplicated before parsing, as value decides every column."""
    values = load(spark, input_dir, "movie_lines").select("value").distinct()
    return parse_movies(values).select(
        "value", "movie_id", "Title", "OriginalLanguage", "CreatedDate", "ReleaseDate", "genres")


def movies_per_language(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per original language as delivered: parsed rows with an id, and distinct ids."""
    parsed = parsed_lines(spark, input_dir).where(F.col("movie_id").isNotNull())
    return parsed.groupBy("OriginalLanguage").agg(
        F.count(F.lit(1)).alias("movie_rows"), F.countDistinct("movie_id").alias("movies"))


def movie_key_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Why each raw movie line has no usable movie id: not_json, no_id, out_of_range or not_integer."""
    lines = load(spark, input_dir, "movie_lines")
    parsed = parse_movies(lines, keep=("file_name", "line_no")).where(F.col("movie_id").isNull())
    id_text = F.get_json_object(F.col("value"), "$.Id")
    number = id_text.try_cast("double")
    whole = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    reason = (
        F.when(~F.coalesce(is_json_object(F.col("value")), F.lit(False)), F.lit("not_json"))
        .when(id_text.isNull(), F.lit("no_id"))
        .when(number.isNotNull() & ((whole > 2147483647) | (whole < -2147483648)), F.lit("out_of_range"))
        .otherwise(F.lit("not_integer"))
    )
    return parsed.select("file_name", "line_no", reason.alias("reason"))


# --- derived relations -------------------------------------------------------------------

def derive_movie_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    values = load(spark, input_dir, "movie_lines").select("value").distinct()
    return languages(parse_movies(values))


def derive_movie_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    return derive_genres(_elements(spark, input_dir))


def movie_genre_arrays(spark: SparkSession, input_dir: str) -> DataFrame:
    return genre_arrays(_elements(spark, input_dir))


def movie_genre_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    return genre_catalog(derive_genres(_elements(spark, input_dir)))


def derive_movie_genre_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    return genre_bridge(parsed_lines(spark, input_dir), derive_genres(_elements(spark, input_dir)))


# --- loads ----------------------------------------------------------------------------------

def export_movie_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land the documents, export them as JSON lines, and read the exported lines back."""
    workspace = Workspace.fresh(spark, "export")
    land_documents(documents_from_table(load(spark, input_dir, "movie_files")), workspace.landing)
    export_lines(read_landing(spark, workspace.landing), workspace.raw)
    return read_raw_lines(spark, workspace.raw).select("value")


def movie_raw_to_bronze(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every raw movie line appended to movie bronze, registered by name; the rows appended."""
    workspace = Workspace.fresh(spark, "movie-bronze")
    R.raw_to_bronze(spark, MOVIES, workspace, delivered_lines(spark, input_dir, "movie_lines"))
    R.register_layers(spark, workspace, MOVIES)
    return R.read_bronze(spark, MOVIES, workspace)


def movie_bronze_to_silver(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest the raw movie lines, then load silver movies; the silver rows appended."""
    workspace = Workspace.fresh(spark, "movie-silver")
    R.raw_to_bronze(spark, MOVIES, workspace, delivered_lines(spark, input_dir, "movie_lines"))
    return R.bronze_to_silver(spark, MOVIES, workspace)


def rebuild_movie_silver(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver movies recomputed from all of bronze after loads that left mixed statuses.

    The feed arrives in two parts split at the middle landing instant; the first part
    is loaded before the second is ingested, so bronze holds loaded, quarantined and
    new rows when the rebuild starts.
    """
    workspace = Workspace.fresh(spark, "movie-rebuild")
    lines = load(spark, input_dir, "movie_lines")
    cut = lines.agg(F.percentile_approx(F.unix_seconds("landed_at"), 0.5)).first()[0]
    early, late = landed_before(lines, datetime.fromtimestamp(cut, timezone.utc))
    for part in (early, late):
        R.raw_to_bronze(spark, MOVIES, workspace, part.select(
            "value", F.col("file_name").alias("_source_file")))
        if part is early:
            R.bronze_to_silver(spark, MOVIES, workspace)
    return R.rebuild_silver(spark, MOVIES, workspace)


def load_repaired_movies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the movie feed, then repair its quarantined records by catalogue page; the rows appended."""
    workspace = Workspace.fresh(spark, "movie-repair")
    R.raw_to_bronze(spark, MOVIES, workspace, delivered_lines(spark, input_dir, "movie_lines"))
    R.bronze_to_silver(spark, MOVIES, workspace)
    return movie_plans.load_repaired_movies(spark, workspace)


def land_movie_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land the source documents, one row per movie, and read the landing table back field by field."""
    workspace = Workspace.fresh(spark, "landing")
    land_documents(documents_from_table(load(spark, input_dir, "movie_files")), workspace.landing)
    return read_landing(spark, workspace.landing).select("movies.*")


def gold_movies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the movies of source documents and feed into the gold table, and read it back by name."""
    workspace = Workspace.fresh(spark, "gold-movies")
    documents = documents_from_table(load(spark, input_dir, "movie_files"), keep=("modified_at",))
    records = catalogue.document_records(documents).unionByName(catalogue.feed_records(load(spark, input_dir, "movie_lines")))
    catalogue.update_movies(spark, workspace, records)
    previous = spark.catalog.currentDatabase()
    try:
        use_database(spark, workspace.database, workspace.catalog)
        name = register_table(spark, workspace.database, catalogue.GOLD_MOVIES, workspace.path("gold", "movies"))
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.table(name).drop("_bucket")


def movie_finances_by_genre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Budget and revenue of the current movies per genre and release year."""
    lines = load(spark, input_dir, "movie_lines")
    return finances_by_genre(parse_movies(lines, keep=("landed_at", "file_name", "line_no")))


def movie_price_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each movie's versions in update order with their prices, to audit price changes across deliveries."""
    lines = load(spark, input_dir, "movie_lines")
    return price_history(parse_movies(lines, keep=("landed_at", "file_name", "line_no")))


def movie_current_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """The current version of each movie, the feed upserted month by month of landing."""
    workspace = Workspace.fresh(spark, "movie-current")
    path = workspace.path("current")
    lines = load(spark, input_dir, "movie_lines")
    month = F.date_trunc("month", F.col("landed_at"))
    months = [r[0] for r in lines.select(month.alias("m")).distinct().orderBy("m").collect()]
    for start in months:
        batch = parse_movies(lines.where(month == F.lit(start)),
                             keep=("landed_at", "file_name", "line_no"))
        upsert_current_versions(spark, batch, path)
    previous = spark.catalog.currentDatabase()
    try:
        use_database(spark, workspace.database, workspace.catalog)
        register_table(spark, workspace.database, CURRENT_MOVIES, path)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return read_table(spark, CURRENT_MOVIES, path).select(*CURRENT_VERSION_COLUMNS)
