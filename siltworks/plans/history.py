"""The history of the user dimension: each state of a user and the period in which the snapshots showed it.

The history is updated one snapshot at a time. States that are still valid lie in one
partition, and those that a snapshot ended in a partition of that snapshot. So an update
rewrites the valid states, adds one partition, and never touches the past.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.catalog import empty_partitions
from siltworks.operators.tables import create_table, overwrite_partitions, staged
from siltworks.schemas import TableSpec
from siltworks.sources.tables import read_table
from siltworks.workspace import Workspace

STATE = ["user_id", "device_id", "name", "address", "phone_number"]
USER_HISTORY = TableSpec(
    "user_history",
    "user_id STRING, device_id BIGINT, name STRING, address STRING, phone_number STRING, "
    "valid_from TIMESTAMP, valid_to TIMESTAMP, _ended_by STRING",
    "_ended_by",
)
HISTORY_COLUMNS = [*STATE, "valid_from", "valid_to"]


class SnapshotOrder(ValueError):
    """A snapshot is older than one that the history already holds."""


def compare_states(valid: DataFrame, snapshot: DataFrame, taken_at: datetime) -> DataFrame:
    """History rows after a snapshot: valid states that it shows again, that it ends, and that it begins.

    States are compared in all columns, NULL equal to NULL; one that a snapshot repeats counts once.
    """
    at = F.lit(taken_at).cast("timestamp")
    known = valid.select(*STATE, "valid_from", F.lit(False).alias("_shown"))
    shown = snapshot.select(*STATE, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("_shown"))
    states = known.unionByName(shown).groupBy(*STATE).agg(F.max("valid_from").alias("valid_from"), F.max("_shown").alias("_shown"))
    ended = ~F.col("_shown")
    return states.select(
        *STATE, F.coalesce("valid_from", at).alias("valid_from"), F.when(ended, at).alias("valid_to"),
        F.when(ended, F.unix_micros(at).cast("string")).alias("_ended_by"),
    )


def apply_snapshot(spark: SparkSession, workspace: Workspace, snapshot: DataFrame, taken_at: datetime) -> None:
    """Bring the stored history up to a snapshot of the user dimension, taken at `taken_at`.

    Snapshots come in the order of their time; applying the latest again changes nothing.
    Ended states are written before the valid ones. An update that stops in between finds
    the old valid states again when it is repeated, and writes the same partitions.
    """
    path = workspace.path("user_history")
    create_table(spark, USER_HISTORY, path)
    spark.catalog.refreshByPath(path)
    history = read_table(spark, USER_HISTORY, path)
    later = history.where(F.greatest("valid_from", "valid_to") > F.lit(taken_at).cast("timestamp"))
    if not later.isEmpty():
        raise SnapshotOrder(f"the history already holds a snapshot later than {taken_at}")
    states = compare_states(history.where("_ended_by IS NULL"), snapshot, taken_at)
    with staged(states, workspace, "user-history") as states:
        overwrite_partitions(states.where("_ended_by IS NOT NULL"), USER_HISTORY, path)
        valid = states.where("_ended_by IS NULL")
        if valid.isEmpty():  # overwriting by rows would leave the old ones
            empty_partitions(spark, workspace, USER_HISTORY, path, [(None,)])
        else:
            overwrite_partitions(valid, USER_HISTORY, path)
    spark.catalog.refreshByPath(path)


def read_history(spark: SparkSession, workspace: Workspace) -> DataFrame:
    return read_table(spark, USER_HISTORY, workspace.path("user_history")).select(*HISTORY_COLUMNS)
