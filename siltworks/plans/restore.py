"""Mending stored silver activity from bronze, only where it is damaged.

Silver and what bronze gives for it are first compared by a count and a sum of row hashes
for each day. Only the days that differ are then compared row by row and replaced. As the
comparison decides what to write, a run that was interrupted is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.catalog import empty_partitions
from siltworks.operators.records import ACTIVITY
from siltworks.operators.tables import overwrite_partitions, staged
from siltworks.plans import refinery as R
from siltworks.workspace import Workspace

_COLUMNS = ("device_id", "steps", "eventtime", "name", "p_eventdate")


def loaded_readings(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """The loaded bronze rows, parsed, without their payload."""
    loaded = R.read_bronze(spark, ACTIVITY, workspace, technical=True).where(F.col("status") == "loaded")
    return R.parse_activity_keys(loaded, ("_row_id",)).withColumn("value", F.lit(None).cast("string"))


def expected_silver(spark: SparkSession, workspace: Workspace, parsed: DataFrame) -> DataFrame:
    """What silver should hold: the reading of every loaded bronze row, with `_bronze_row_id` and `_origin`.

    A reading that was repaired through a user who has left the dimension since can't be
    computed again; it is taken as silver holds it.
    """
    keyed = R.find_devices(parsed, R.read_dimension(spark, workspace), ("_row_id",))
    known = keyed.where(F.col("device_id").isNotNull()).select(*_COLUMNS, F.col("_row_id").alias("_bronze_row_id"), "_origin")
    gone = keyed.where(F.col("device_id").isNull()).select(F.col("_row_id").alias("_bronze_row_id"))
    silver = R.read_silver(spark, ACTIVITY, workspace, technical=True).select(*known.columns)
    return known.unionByName(silver.join(gone, "_bronze_row_id", "left_semi").dropDuplicates(["_bronze_row_id"]).select(*known.columns))


def _side_by_side(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of both, told apart by `_expected`."""
    return expected.select(*_COLUMNS, F.lit(True).alias("_expected")).unionByName(
        stored.select(*_COLUMNS, F.lit(False).alias("_expected")))


def _on(days: list) -> Column:
    day = F.col("p_eventdate")
    named = day.isin([value for value in days if value is not None])
    return named | day.isNull() if None in days else named


def restore_silver(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Replace the days of silver that have lost, repeated or altered rows; sound days are not touched.

    Returns for each day its `stored_rows` before, its `missing_rows` and `surplus_rows`, each
    repeat counting, and whether it was `rewritten`. Bronze stays as it is. The days pass through
    Spark's driver.
    """
    R.assert_unique_users(R.read_dimension(spark, workspace))
    path = R.tables(ACTIVITY, workspace)[1]
    spark.catalog.refreshByPath(path)
    # Parsed once for both comparisons.
    with staged(loaded_readings(spark, workspace), workspace, "loaded") as parsed:
        return _restore(spark, workspace, path, expected_silver(spark, workspace, parsed))


def _restore(spark: SparkSession, workspace: Workspace, path: str, expected: DataFrame) -> DataFrame:
    stored = R.read_silver(spark, ACTIVITY, workspace)
    # NULLs leave a hash as it is, so where they are is hashed too.
    row = F.xxhash64(*_COLUMNS, *[F.col(name).isNull() for name in _COLUMNS]).cast("decimal(38,0)")
    days = _side_by_side(expected, stored).groupBy("p_eventdate").agg(
        F.count_if(~F.col("_expected")).alias("stored"), F.count_if("_expected").alias("expected"),
        F.sum(F.when(F.col("_expected"), row).otherwise(-row)).alias("difference")).collect()
    damaged = [day["p_eventdate"] for day in days if day["stored"] != day["expected"] or day["difference"]]

    changes = {}
    if damaged:
        with staged(expected.where(_on(damaged)), workspace, "restored") as rows:
            surplus = F.sum(F.when(F.col("_expected"), -1).otherwise(1))
            kinds = _side_by_side(rows, stored.where(_on(damaged))).groupBy(*_COLUMNS).agg(surplus.alias("n"))
            found = kinds.groupBy("p_eventdate").agg(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.sum(F.greatest("n", F.lit(0))))
            changes = {day: (missing, more) for day, missing, more in found.collect()}
            overwrite_partitions(rows, ACTIVITY.silver, path)
        # Overwriting by rows leaves a day alone that should have none.
        emptied = [(day["p_eventdate"],) for day in days if day["stored"] and not day["expected"]]
        if emptied:
            empty_partitions(spark, workspace, ACTIVITY.silver, path, emptied)
        spark.catalog.refreshByPath(path)
    report = [(day["p_eventdate"], day["stored"], *changes.get(day["p_eventdate"], (0, 0)), day["p_eventdate"] in changes) for day in days]
    return spark.createDataFrame(
        report, "p_eventdate DATE, stored_rows BIGINT, missing_rows BIGINT, surplus_rows BIGINT, rewritten BOOLEAN")
