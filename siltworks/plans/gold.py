"""The gold table of steps per device, user and day, brought up to date batch by batch.

A batch changes the days of its readings. It can also change days on which a device sent
broken readings, as these take their steps from the nearest valid readings before and
after, which may lie on other days. Each gold row notes whether its day has valid and broken
readings, so the days that a batch affects, and the days needed to compute them, are found in
the gold table, and only those partitions of silver are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.operators.repair import usable_devices
from siltworks.operators.tables import create_table, overwrite_partitions, staged
from siltworks.plans.reports import interpolate_broken
from siltworks.schemas import TableSpec
from siltworks.sources.tables import read_table
from siltworks.workspace import Workspace

DAILY_STEPS = TableSpec(
    "gold_user_daily_steps",
    "device_id INT, user_id STRING, p_eventdate DATE, readings BIGINT, total_steps BIGINT",
    "p_eventdate", "_valid BOOLEAN, _broken BOOLEAN",
)


def distinct_readings(silver: DataFrame) -> DataFrame:
    """The timed readings, each counted once however often it was delivered."""
    timed = silver.where(F.col("eventtime").isNotNull())
    return timed.select("device_id", "steps", "eventtime", "name", "p_eventdate").distinct()


def day_links(known: DataFrame, batch: DataFrame) -> DataFrame:
    """Per device and day: whether a batch affects it, and the nearest days with valid readings.

    `known` holds the `device_id`, `p_eventdate`, `_valid` and `_broken` of gold rows; `batch`
    holds silver rows. `before` and `after` are NULL on days without broken readings. The
    windows run over one row per device and day.
    """
    columns = ["device_id", "p_eventdate", "_valid", "_broken"]
    fresh = batch.where(F.col("eventtime").isNotNull()).select(
        "device_id", "p_eventdate", (F.col("steps") >= 0).alias("_valid"), (F.col("steps") == -1).alias("_broken"))
    rows = known.select(*columns, F.lit(False).alias("_fresh")).unionByName(fresh.withColumn("_fresh", F.lit(True)))
    some = lambda condition: F.coalesce(F.max(condition), F.lit(False))
    days = rows.groupBy("device_id", "p_eventdate").agg(
        some(F.col("_valid")).alias("_valid"), some(F.col("_broken")).alias("_broken"), some(F.col("_fresh")).alias("_fresh"),
        some(F.col("_valid") & F.col("_fresh")).alias("_fresh_valid"))

    def nearest(order: Column) -> Column:
        earlier = Window.partitionBy("device_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        valid_day = F.when(F.col("_valid"), F.struct(F.col("p_eventdate").alias("day"), F.col("_fresh_valid").alias("fresh")))
        return F.last(valid_day, ignorenulls=True).over(earlier)

    linked = days.select("p_eventdate", "_broken", "_fresh", nearest(F.asc("p_eventdate")).alias("b"), nearest(F.desc("p_eventdate")).alias("a"))
    reached = F.coalesce(F.col("b.fresh"), F.lit(False)) | F.coalesce(F.col("a.fresh"), F.lit(False))
    return linked.select(
        "p_eventdate", (F.col("_fresh") | F.col("_broken") & reached).alias("affected"),
        F.when(F.col("_broken"), F.col("b.day")).alias("before"), F.when(F.col("_broken"), F.col("a.day")).alias("after"))


def daily_user_steps(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Gold rows of silver rows: repeats counted once, broken steps replaced, totals by device, user and day.

    A device with several current users gives each of them a row, one without any a row
    with a NULL user. Other negative and NULL steps add nothing.
    """
    readings = distinct_readings(silver)
    # Repeats have no effect on what is nearest, so not all readings need be made distinct twice.
    repaired = interpolate_broken(silver).select("device_id", "eventtime", "repaired_steps").distinct()
    broken = F.col("steps") == -1
    whole = readings.where(~broken | F.col("steps").isNull()).withColumn("repaired_steps", F.col("steps"))
    mended = readings.where(broken).join(repaired, ["device_id", "eventtime"], "left")
    used = F.col("repaired_steps")
    daily = whole.unionByName(mended).groupBy("device_id", "p_eventdate").agg(
        F.count("*").alias("readings"),
        F.sum(F.when(used >= 0, used)).cast("bigint").alias("total_steps"),
        (F.count_if(F.col("steps") >= 0) > 0).alias("_valid"),
        (F.count_if(broken) > 0).alias("_broken"),
    )
    users = usable_devices(dimension).select("user_id", F.col("_repair_device").alias("device_id")).distinct()
    return daily.join(users, "device_id", "left").select(*DAILY_STEPS.columns, "_valid", "_broken")


def update_daily_steps(spark: SparkSession, workspace: Workspace, silver: DataFrame, batch: DataFrame, dimension: DataFrame) -> list:
    """Recompute exactly the days that newly loaded silver rows (`batch`) affect; returns these days.

    `silver` is the whole silver table, the batch included. Days are replaced, so a repeated
    update changes nothing. After a change of the dimension, pass all of silver as the batch.
    """
    path = workspace.path("gold", "user_daily_steps")
    create_table(spark, DAILY_STEPS, path)
    spark.catalog.refreshByPath(path)
    known = read_table(spark, DAILY_STEPS, path, technical=True)
    with staged(day_links(known, batch), workspace, "gold-days") as links:
        days = [row[0] for row in links.where("affected").select("p_eventdate").distinct().collect()]
        if not days:
            return []
        near = links.where(F.col("p_eventdate").isin(days)).select(F.explode(F.array("before", "after")).alias("day"))
        needed = {row[0] for row in near.where("day IS NOT NULL").distinct().collect()} | set(days)
    near_days = silver.where(F.col("p_eventdate").isin(sorted(needed)))
    rows = daily_user_steps(near_days, dimension).where(F.col("p_eventdate").isin(days))
    overwrite_partitions(rows, DAILY_STEPS, path)
    spark.catalog.refreshByPath(path)
    return sorted(days)
