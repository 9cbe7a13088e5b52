"""The movie job: source documents -> landing -> raw JSON lines -> bronze -> silver.

Alongside silver it keeps three relations up to date: each movie's genres (from the
documents), the movie-to-genre bridge (movies joined to genre rows) and the movie
languages (distinct parsed rows).

Each run takes the documents that no run before has landed, and adds a partition of its
own to every table. The bridge grows by what the new rows of either side match on the
other: new movies with all genres, and earlier movies with new genres.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.catalog import register_table, use_database
from siltworks.operators.movies import keyed_genres, land_documents, languages, read_landing, to_json_lines
from siltworks.operators.records import MOVIES
from siltworks.operators.tables import create_table, overwrite_partitions, staged
from siltworks.plans import refinery as R
from siltworks.schemas import TableSpec
from siltworks.sources.files import read_raw_lines
from siltworks.sources.tables import read_table
from siltworks.workspace import Workspace

GENRES = TableSpec("movie_genres", "movie_id BIGINT, genres_id BIGINT, name STRING, _document STRING, _run INT", "_run")
BRIDGE = TableSpec("movie_genre_bridge", "movie_id INT, genres_id BIGINT, _run INT", "_run")
LANGUAGES = TableSpec(
    "movie_languages", "value STRING, movie_id INT, Title STRING, OriginalLanguage STRING, _run INT", "_run"
)
LANDED_MOVIES = TableSpec("movie_landing", "movies STRUCT<Id: BIGINT>, _run INT", "_run")
LANDED_FILES = TableSpec("landed_files", "file_path STRING, _run INT", "_run")
RUN_STEPS = TableSpec("movie_run_steps", "run INT, step STRING")
_RELATIONS = ((GENRES, "genres"), (BRIDGE, "bridge"), (LANGUAGES, "languages"))

#: New documents that are read by name, without opening any other file; more are found by a join.
NAMED_DOCUMENTS = 10_000


def _steps(spark: SparkSession, workspace: Workspace) -> tuple[int, set[str]]:
    """The number of the run to do next, or to complete, and its steps that are done."""
    path = workspace.path("movie_run_steps")
    create_table(spark, RUN_STEPS, path)
    spark.catalog.refreshByPath(path)
    rows = spark.read.schema(RUN_STEPS.ddl).parquet(path).collect()
    run = 1 + sum(row.step == "finished" for row in rows)
    return run, {row.step for row in rows if row.run == run}


def _note(spark: SparkSession, workspace: Workspace, run: int, step: str) -> None:
    spark.createDataFrame([(run, step)], RUN_STEPS.ddl).coalesce(1).write.mode("append").parquet(workspace.path("movie_run_steps"))


def _named(documents: DataFrame, files: DataFrame) -> DataFrame:
    """The documents that `files` lists."""
    few = [row.file_path for row in files.select("file_path").limit(NAMED_DOCUMENTS + 1).collect()]
    if len(few) > NAMED_DOCUMENTS:
        return documents.join(files.select("file_path"), "file_path", "left_semi")
    return documents.where(F.col("file_path").isin(few))


def not_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is not stored yet. The stored keys are only looked through for those of `rows`."""
    known = stored.join(rows.select(key).distinct(), key, "left_semi").select(key).distinct()
    return rows.join(known, key, "left_anti")


def bridge_growth(new_movies: DataFrame, old_movies: DataFrame, new_genres: DataFrame, old_genres: DataFrame) -> DataFrame:
    """The pairs that new movies and new genre rows add to the join of both by `movie_id`, repeats kept."""
    of_new_movies = new_movies.join(old_genres.unionByName(new_genres), "movie_id")
    of_old_movies = old_movies.join(new_genres, "movie_id")
    return of_new_movies.unionByName(of_old_movies).select(F.col("movie_id").cast("int").alias("movie_id"), "genres_id")


def _add_relations(spark: SparkSession, workspace: Workspace, run: int) -> None:
    """Write this run's partition of the genre, bridge and language relations; a repeated run writes the same."""
    for spec, folder in _RELATIONS:
        create_table(spark, spec, workspace.path(folder))

    def add(rows: DataFrame, spec: TableSpec, folder: str) -> None:
        overwrite_partitions(rows.withColumn("_run", F.lit(run)).select(*spec.columns), spec, workspace.path(folder))
        spark.catalog.refreshByPath(workspace.path(folder))

    before, now = F.col("_run") < run, F.col("_run") == run
    stored = lambda spec, folder: read_table(spark, spec, workspace.path(folder))
    landing = read_landing(spark, workspace.path("landing", f"_run={run}"))
    add(not_stored(keyed_genres(landing), stored(GENRES, "genres").where(before), "_document"), GENRES, "genres")

    # A movie counts if its id is a 32-bit integer, as in silver.
    movies = stored(LANDED_MOVIES, "landing").select(F.col("movies.Id").alias("movie_id"), "_run")
    movies = movies.where(F.col("movie_id").try_cast("int").isNotNull())
    genres = stored(GENRES, "genres").select("movie_id", "genres_id", "_run")
    parts = [table.where(of).drop("_run") for table in (movies, genres) for of in (now, before)]
    add(bridge_growth(*parts), BRIDGE, "bridge")

    lines = read_raw_lines(spark, workspace.path("raw", f"_run={run}"))
    parsed = languages(MOVIES.parse(lines, ()))
    add(not_stored(parsed, stored(LANGUAGES, "languages").where(before), "value"), LANGUAGES, "languages")


def register_movies(spark: SparkSession, workspace: Workspace) -> None:
    """Register bronze, silver and the derived relations by name; restores the current database."""
    previous = spark.catalog.currentDatabase()
    try:
        use_database(spark, workspace.database, workspace.catalog)
        bronze, silver = R.tables(MOVIES, workspace)
        register_table(spark, workspace.database, MOVIES.bronze, bronze)
        register_table(spark, workspace.database, MOVIES.silver, silver)
        for spec, folder in _RELATIONS:
            register_table(spark, workspace.database, spec, workspace.path(folder))
    finally:
        spark.catalog.setCurrentDatabase(previous)


def movie_run(spark: SparkSession, workspace: Workspace, documents: DataFrame,
              ingest_time: datetime | None = None, datasource: str | None = None) -> DataFrame:
    """The movie job for all documents (`file_path`, `content`) not landed before; returns silver movies.

    Lands the new documents, exports them as JSON lines to the raw folder, ingests the
    raw text into bronze, loads silver and marks every bronze row, then adds to the
    genre, bridge and language relations and registers all tables. Without new documents
    nothing changes. A run that was interrupted is completed by the next one, which first
    takes the same documents: every step either replaces its own partition or, like the
    ingest and the load, leaves out what is there already.
    """
    R.ensure_tables(spark, MOVIES, workspace)
    run, done = _steps(spark, workspace)
    files = workspace.path("landed_files")
    if "listed" not in done:
        create_table(spark, LANDED_FILES, files)
        landed = read_table(spark, LANDED_FILES, files).where(F.col("_run") < run)
        new = documents.select("file_path").join(landed, "file_path", "left_anti").distinct()
        new.write.mode("overwrite").parquet(f"{files}/_run={run}")
        if spark.read.schema("file_path STRING").parquet(f"{files}/_run={run}").isEmpty():
            return R.read_silver(spark, MOVIES, workspace)
        _note(spark, workspace, run, "listed")

    landing, raw = workspace.path("landing", f"_run={run}"), workspace.path("raw", f"_run={run}")
    if "exported" not in done:
        new = spark.read.schema("file_path STRING").parquet(f"{files}/_run={run}")
        land_documents(_named(documents, new), landing, "overwrite")
        to_json_lines(read_landing(spark, landing)).write.mode("overwrite").text(raw)
        _note(spark, workspace, run, "exported")

    lines = R.unseen_files(spark, MOVIES, workspace, read_raw_lines(spark, raw))
    R.raw_to_bronze(spark, MOVIES, workspace, lines, ingest_time, datasource)
    R.bronze_to_silver(spark, MOVIES, workspace)
    _add_relations(spark, workspace, run)
    register_movies(spark, workspace)
    _note(spark, workspace, run, "finished")
    return R.read_silver(spark, MOVIES, workspace)


def read_bridge(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """The stored movie-to-genre bridge: `movie_id` and `genres_id`, repeats kept."""
    return read_table(spark, BRIDGE, workspace.path("bridge")).select("movie_id", "genres_id")


def ids_by_page(silver: DataFrame, pages: DataFrame) -> DataFrame:
    """The movie id of each catalogue page (`TmdbUrl`) among `pages` whose silver rows all have the same."""
    found = silver.where("TmdbUrl <> ''").join(pages.select("TmdbUrl").distinct(), "TmdbUrl", "left_semi")
    ids = found.groupBy("TmdbUrl").agg(F.min("movie_id").alias("_id"), F.max("movie_id").alias("_other"))
    return ids.where("_id = _other").select("TmdbUrl", F.col("_id").alias("movie_id"))


def load_repaired_movies(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Give quarantined movies the id of the loaded movie with the same catalogue page, and load them.

    Only an unambiguous page repairs; all others stay quarantined. Returns the rows appended
    to silver. A run without anything to repair changes neither table, and one that was
    interrupted is completed by the next.
    """
    quarantined = R.read_bronze(spark, MOVIES, workspace, technical=True).where(F.col("status") == "quarantined")
    parsed = MOVIES.parse(quarantined, R.PLACE).drop("movie_id")
    repaired = parsed.join(ids_by_page(R.read_silver(spark, MOVIES, workspace), parsed), "TmdbUrl")
    rows = repaired.select(*MOVIES.silver.columns, *R.PLACE)
    with staged(rows, workspace, "movie-repair") as batch:
        parts = R.batch_partitions(batch, MOVIES.silver.partition_by)
        if not parts.ingest_dates:
            return R.read_silver(spark, MOVIES, workspace).where("false")
        return R.load_rekeyed(spark, MOVIES, workspace, batch, parts)


def landed_before(lines: DataFrame, cut: datetime) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines at an instant of `landed_at`: earlier and the rest."""
    early = F.col("landed_at") < F.lit(cut)
    return lines.where(early), lines.where(~early)
