"""Activity jobs over a folder of input tables.

Inputs: `activity_lines` (the raw feed, one row per delivered line), `activity_bronze`
(a bronze table left by earlier loads) and `people` (user dimension snapshots).
Jobs that change tables work in a fresh workspace below the session's shared
checkpoint folder and return lazily read results, whose files outlive the call.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.casts import utc_date
from siltworks.functions.payloads import parse_activity
from siltworks.jobs.inputs import delivered_lines, load
from siltworks.operators.bronze import adopt_bronze
from siltworks.operators.catalog import register_table, use_database
from siltworks.operators.loads import finish_load
from siltworks.operators.records import ACTIVITY, label_side, target_status
from siltworks.operators.repair import (
    assert_unique_users,
    latest_snapshot,
    repair_rows,
    unrepairable_rows,
)
from siltworks.operators.status import merge_status
from siltworks.plans import refinery as R
from siltworks.plans import gold, reports
from siltworks.schemas import ACTIVITY_FIELDS, MOVIE_TEXT_FIELDS, USERS
from siltworks.sources.tables import read_table
from siltworks.workspace import Workspace


def adopted_workspace(spark: SparkSession, input_dir: str, label: str) -> Workspace:
    """A fresh workspace whose activity bronze holds the stored `activity_bronze` rows."""
    workspace = Workspace.fresh(spark, label)
    R.ensure_tables(spark, ACTIVITY, workspace)
    adopt_bronze(spark, load(spark, input_dir, "activity_bronze"), ACTIVITY.bronze,
                 R.tables(ACTIVITY, workspace)[0])
    spark.catalog.refreshByPath(R.tables(ACTIVITY, workspace)[0])
    return workspace


def refinery_silver(spark: SparkSession, input_dir: str, label: str = "activity-run") -> tuple[Workspace, DataFrame]:
    """Run the whole activity job on the input feed; the workspace and final silver."""
    workspace = Workspace.fresh(spark, label)
    silver = R.activity_run(
        spark, workspace, delivered_lines(spark, input_dir, "activity_lines"),
        load(spark, input_dir, "people"),
    )
    return workspace, silver


# --- parsing and splitting ---------------------------------------------------------

def parse_activity_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every bronze payload parsed into typed silver fields, with a lenient integer key."""
    return parse_activity(load(spark, input_dir, "activity_bronze"))


def parse_activity_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantined bronze rows parsed with the device field kept as delivered text."""
    bronze = load(spark, input_dir, "activity_bronze").where(F.col("status") == "quarantined")
    return parse_activity(bronze, quarantine=True)


def split_activity_clean_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every parsed bronze row labelled 'clean' or 'quarantine' by its device key."""
    return label_side(parse_activity(load(spark, input_dir, "activity_bronze")), "device_id")


# --- loads ---------------------------------------------------------------------------

def activity_bronze_to_silver(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the new rows of the stored bronze into silver; returns the rows appended."""
    workspace = adopted_workspace(spark, input_dir, "bronze-to-silver")
    return R.bronze_to_silver(spark, ACTIVITY, workspace)


def repair_quarantined_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantined readings re-keyed through the current user dimension (no write)."""
    dimension = latest_snapshot(load(spark, input_dir, "people"))
    assert_unique_users(dimension)
    bronze = load(spark, input_dir, "activity_bronze").where(F.col("status") == "quarantined")
    return repair_rows(bronze, dimension)


def load_repaired_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append repaired readings to silver and mark their bronze rows loaded."""
    workspace = adopted_workspace(spark, input_dir, "load-repaired")
    R.refresh_dimension(spark, workspace, load(spark, input_dir, "people"))
    return R.load_repaired(spark, workspace)


def repair_from_user_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """After a full run, recover the readings of users who have since left; the rows appended to silver."""
    workspace, _ = refinery_silver(spark, input_dir, "history-repair")
    return R.load_repaired_in_time(spark, workspace, load(spark, input_dir, "people"))


def activity_incremental_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The activity job on the first of each month over a raw folder that is never emptied; each file's rows by status.

    A run takes the files that arrived before it and the latest user snapshot taken before it.
    Only the first and last month of arrival come to the driver.
    """
    workspace = Workspace.fresh(spark, "activity-months")
    lines, people = load(spark, input_dir, "activity_lines"), load(spark, input_dir, "people")
    arrivals = lines.groupBy("file_name").agg(F.min("landed_at").alias("arrived_at"))
    day = utc_date(F.col("arrived_at"))
    month = F.year(day) * 12 + F.month(day)
    first, last = arrivals.agg(F.min(month), F.max(month)).first()
    R.ensure_tables(spark, ACTIVITY, workspace)
    for number in range(first, last + 1) if first else ():
        run_at = datetime(number // 12, number % 12 + 1, 1, tzinfo=timezone.utc)
        arrived = lines.join(arrivals.where(F.col("arrived_at") < F.lit(run_at)), "file_name", "left_semi")
        raw = arrived.select("value", F.col("file_name").alias("_source_file"))
        R.activity_run(spark, workspace, raw, people.where(F.col("snapshot_at") < F.lit(run_at)), run_at)
    status = F.col("status")
    return R.read_bronze(spark, ACTIVITY, workspace, technical=True).groupBy(
        F.col("_source_file").alias("file_name"), F.col("ingesttime").alias("run_at")).agg(
        F.count("*").alias("bronze_rows"), F.count_if(status == "loaded").alias("loaded_rows"),
        F.count_if(status == "quarantined").alias("quarantined_rows"))


def activity_refinery_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The final silver table of a full run from raw lines, with repair."""
    return refinery_silver(spark, input_dir)[1]


def rebuild_activity_silver(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver recomputed from all of the stored bronze, repairs included."""
    workspace = adopted_workspace(spark, input_dir, "rebuild")
    R.refresh_dimension(spark, workspace, load(spark, input_dir, "people"))
    return R.rebuild_activity(spark, workspace)


def replay_daily_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """The activity job run once per landing day, in date order; returns final silver.

    Each day's lines are ingested with midnight UTC of that day as ingest time, then
    loaded and repaired in one pass over that day's bronze partition. The dimension is
    the same for every day, so rows left quarantined on earlier days cannot become
    repairable later and need no second look. Only the list of landing days comes
    to the driver.
    """
    workspace = Workspace.fresh(spark, "replay")
    R.refresh_dimension(spark, workspace, load(spark, input_dir, "people"))
    assert_unique_users(R.read_dimension(spark, workspace))
    R.ensure_tables(spark, ACTIVITY, workspace)
    # Arrange the feed by landing day once, so each day reads only its own partition.
    landing_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    by_day = workspace.path("raw_by_day")
    load(spark, input_dir, "activity_lines").select(
        "value", F.col("file_name").alias("_source_file"), landing_day.alias("landing_day")
    ).write.partitionBy("landing_day").parquet(by_day)
    lines = spark.read.parquet(by_day)
    days = [r[0] for r in lines.select("landing_day").distinct().orderBy("landing_day").collect()]
    # All days are one load: if it stops on any of them, the next load looks for rows already in silver.
    whole = R.start_load(spark, ACTIVITY, workspace)
    for day in days:
        midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        batch = lines.where(F.col("landing_day") == F.lit(day)).select("value", "_source_file")
        R.raw_to_bronze(spark, ACTIVITY, workspace, batch, midnight, batch=f"day-{day}")
        R.load_activity_batch(spark, workspace, day, f"day-{day}", whole)
        whole = replace(whole, resumed=False)
    finish_load(spark, whole)
    return R.read_silver(spark, ACTIVITY, workspace)


def merge_bronze_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole stored bronze, read back by name, after setting its new rows' statuses by payload."""
    workspace = adopted_workspace(spark, input_dir, "merge-status")
    new = R.read_bronze(spark, ACTIVITY, workspace).where(F.col("status") == "new")
    source = parse_activity(new).select("value", target_status("device_id").alias("status"))
    merge_status(spark, ACTIVITY.bronze, R.tables(ACTIVITY, workspace)[0], source, "new")
    database = R.register_layers(spark, workspace, ACTIVITY)
    return spark.table(f"`{database}`.`{ACTIVITY.bronze.name}`").select(*ACTIVITY.bronze.columns)


def read_stored_silver(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver as stored by a bronze-to-silver load, read back by path with its schema."""
    workspace = adopted_workspace(spark, input_dir, "stored-silver")
    R.bronze_to_silver(spark, ACTIVITY, workspace)
    return read_table(spark, ACTIVITY.silver, R.tables(ACTIVITY, workspace)[1])


def read_bronze_by_status(spark: SparkSession, input_dir: str, status: str = "quarantined") -> DataFrame:
    """Bronze rows whose status equals `status` exactly; the filter reaches the scan."""
    return load(spark, input_dir, "activity_bronze").where(F.col("status") == status).select(
        *ACTIVITY.bronze.columns)


def register_layer_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register stored bronze and the current dimension by name; rows read back per name."""
    workspace = adopted_workspace(spark, input_dir, "register")
    R.refresh_dimension(spark, workspace, load(spark, input_dir, "people"))
    previous = spark.catalog.currentDatabase()
    database = workspace.database
    try:
        for _ in range(2):
            use_database(spark, database, workspace.catalog)
            register_table(spark, database, ACTIVITY.bronze, R.tables(ACTIVITY, workspace)[0],
                           "activity_bronze")
            register_table(spark, database, USERS, workspace.users, "users")
        counts = [
            (name, spark.table(f"`{database}`.`{name}`").count())
            for name in ("activity_bronze", "users")
        ]
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


# --- reports over the silver of a full run --------------------------------------------

def activity_device_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.device_step_stats(activity_refinery_run(spark, input_dir))


def daily_steps_per_device(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.daily_steps(activity_refinery_run(spark, input_dir))


def hourly_activity_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hourly_profile(activity_refinery_run(spark, input_dir))


def approx_daily_active_devices(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.daily_active_devices(activity_refinery_run(spark, input_dir))


def approx_steps_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.daily_step_quantiles(activity_refinery_run(spark, input_dir))


def distinct_silver_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.distinct_with_copies(activity_refinery_run(spark, input_dir))


def interpolate_broken_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.interpolate_broken(activity_refinery_run(spark, input_dir))


def device_reading_gaps(spark: SparkSession, input_dir: str, longer_than: int = 24 * 3600) -> DataFrame:
    """Stretches of more than a day without a valid reading, per device, to find devices that stopped reporting."""
    return reports.reading_gaps(activity_refinery_run(spark, input_dir), longer_than)


def gold_user_daily_steps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the activity job, bring the gold table of daily steps up to date, and read it back by name."""
    workspace, silver = refinery_silver(spark, input_dir, "gold")
    gold.update_daily_steps(spark, workspace, silver, silver, R.read_dimension(spark, workspace))
    previous = spark.catalog.currentDatabase()
    try:
        use_database(spark, workspace.database, workspace.catalog)
        name = register_table(spark, workspace.database, gold.DAILY_STEPS, workspace.path("gold", "user_daily_steps"))
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.table(name).select(*gold.DAILY_STEPS.columns)


def silver_bronze_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row reconciling bronze statuses with silver rows after a full run."""
    workspace, _ = refinery_silver(spark, input_dir, "reconcile")
    bronze = R.read_bronze(spark, ACTIVITY, workspace).select(
        F.lit(True).alias("_bronze"), "status", F.lit(None).cast("string").alias("_origin"))
    silver = R.read_silver(spark, ACTIVITY, workspace, technical=True).select(
        F.lit(False).alias("_bronze"), F.lit(None).cast("string").alias("status"), "_origin")
    in_bronze = F.col("_bronze")
    return bronze.unionByName(silver).agg(
        F.count_if(in_bronze).alias("bronze_rows"),
        F.count_if(in_bronze & (F.col("status") == "loaded")).alias("loaded_rows"),
        F.count_if(in_bronze & (F.col("status") == "quarantined")).alias("quarantined_rows"),
        F.count_if(in_bronze & (F.col("status") == "new")).alias("new_rows"),
        F.count_if(~in_bronze).alias("silver_rows"),
        F.count_if(~in_bronze & (F.col("_origin") == "repair")).alias("repaired_rows"),
    )


def silver_partition_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, data files and devices per silver partition after a full run."""
    workspace, _ = refinery_silver(spark, input_dir, "profile")
    stored = spark.read.schema(ACTIVITY.silver.stored_schema).parquet(R.tables(ACTIVITY, workspace)[1])
    return reports.partition_profile(
        stored.select("p_eventdate", "device_id", F.col("_metadata.file_path").alias("_file")),
        "p_eventdate")


# --- bronze and feed audits ---------------------------------------------------------

def quarantine_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantined bronze rows per ingest date: repairable now, or why not."""
    return reports.quarantine_backlog(load(spark, input_dir, "activity_bronze"),
                                      latest_snapshot(load(spark, input_dir, "people")))


def bronze_status_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.bronze_status_counts(load(spark, input_dir, "activity_bronze"))


def quarantine_rate_by_datasource(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.quarantine_rate(load(spark, input_dir, "activity_bronze"))


def duplicate_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.duplicate_payloads(load(spark, input_dir, "activity_bronze"))


def unrepairable_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantined rows that repair cannot fix, with the reason each one stays."""
    bronze = load(spark, input_dir, "activity_bronze").where(F.col("status") == "quarantined")
    return unrepairable_rows(bronze, latest_snapshot(load(spark, input_dir, "people")))


def late_activity_readings(spark: SparkSession, input_dir: str, delay_seconds: int = 24 * 3600) -> DataFrame:
    return reports.late_readings(load(spark, input_dir, "activity_lines"), delay_seconds)


def raw_file_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.raw_file_inventory(load(spark, input_dir, "activity_lines"))


def feed_field_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """The JSON fields and value types of both feeds, to find fields that the schemas miss or misread."""
    activity = reports.field_inventory(load(spark, input_dir, "activity_lines"), "activity", list(ACTIVITY_FIELDS))
    return activity.unionByName(
        reports.field_inventory(load(spark, input_dir, "movie_lines"), "movie", list(MOVIE_TEXT_FIELDS)))


def count_raw_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.raw_line_counts(load(spark, input_dir, "activity_lines"), "activity_lines").unionByName(
        reports.raw_line_counts(load(spark, input_dir, "movie_lines"), "movie_lines"))
