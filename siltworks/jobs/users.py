"""User-dimension jobs over a folder of input tables (`people`, `deletion_requests`, `activity_bronze`)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.jobs.activity import adopted_workspace
from siltworks.jobs.inputs import load
from siltworks.operators.catalog import create_table_as_select, register_table, use_database
from siltworks.operators.records import ACTIVITY
from siltworks.operators.repair import latest_snapshot
from siltworks.plans import refinery as R
from siltworks.plans import users
from siltworks.plans.history import HISTORY_COLUMNS, USER_HISTORY, apply_snapshot
from siltworks.schemas import DELETIONS, USERS
from siltworks.sources.tables import read_table
from siltworks.workspace import Workspace


def refresh_user_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Overwrite the stored dimension with the latest snapshot and read it back by name."""
    workspace = Workspace.fresh(spark, "users")
    R.refresh_dimension(spark, workspace, load(spark, input_dir, "people"))
    previous = spark.catalog.currentDatabase()
    try:
        use_database(spark, workspace.database, workspace.catalog)
        name = register_table(spark, workspace.database, USERS, workspace.users)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.table(name).select(*USERS.columns)


def build_deletion_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the `deletions` table: current users whose exact id was requested."""
    workspace = Workspace.fresh(spark, "deletions")
    current = latest_snapshot(load(spark, input_dir, "people"))
    query = users.deletion_list(current, load(spark, input_dir, "deletion_requests"))
    previous = spark.catalog.currentDatabase()
    try:
        use_database(spark, workspace.database, workspace.catalog)
        name = create_table_as_select(spark, workspace.database, DELETIONS, query, workspace.deletions)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.table(name)


def dimension_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return users.dimension_key_audit(latest_snapshot(load(spark, input_dir, "people")))


def user_snapshot_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    return users.snapshot_changes(spark, load(spark, input_dir, "people"))


def user_dimension_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every state of each user with its period of validity, the snapshots applied one by one in order.

    Only the instants of the snapshots come to the driver.
    """
    workspace = Workspace.fresh(spark, "user-history")
    people = load(spark, input_dir, "people")
    moment = F.unix_micros("snapshot_at")
    for row in people.select(moment.alias("at")).distinct().orderBy("at").collect():
        taken_at = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=row["at"])
        apply_snapshot(spark, workspace, people.where(F.col("snapshot_at") == F.lit(taken_at).cast("timestamp")), taken_at)
    previous = spark.catalog.currentDatabase()
    try:
        use_database(spark, workspace.database, workspace.catalog)
        name = register_table(spark, workspace.database, USER_HISTORY, workspace.path("user_history"))
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.table(name).select(*HISTORY_COLUMNS)


def deletion_impact_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per user on the deletion list: device, requests and bronze readings that are theirs."""
    current = latest_snapshot(load(spark, input_dir, "people"))
    requests = load(spark, input_dir, "deletion_requests")
    deletions = users.deletion_list(current, requests)
    return users.deletion_impact(deletions, current, requests, load(spark, input_dir, "activity_bronze"))


def erase_deleted_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Erase users on the deletion list from the dimension, bronze and silver.

    Bronze is the stored activity bronze after its new rows are loaded to silver; the
    result lists rows before, erased and after for each table.
    """
    workspace = adopted_workspace(spark, input_dir, "erase")
    R.refresh_dimension(spark, workspace, load(spark, input_dir, "people"))
    R.bronze_to_silver(spark, ACTIVITY, workspace)
    current = read_table(spark, USERS, workspace.users)
    deletions = users.deletion_list(current, load(spark, input_dir, "deletion_requests"))
    bronze, silver = R.tables(ACTIVITY, workspace)
    return users.erase_users(spark, workspace, deletions, ACTIVITY.bronze, bronze,
                             ACTIVITY.silver, silver)
