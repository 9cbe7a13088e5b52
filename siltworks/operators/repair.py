"""The user dimension and the repair of mis-keyed activity readings.

A reading is mis-keyed when its device field holds the user's id instead of the
device number. Repair looks the text up in the current user dimension and takes the
user's device. The dimension must hold each user once, or a reading could be
loaded twice under two devices; the check runs before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.payloads import parse_activity
from siltworks.schemas import USERS


class AmbiguousDimension(ValueError):
    """A user id occurs more than once in the current dimension."""


def latest_snapshot(people: DataFrame, column: str = "snapshot_at") -> DataFrame:
    """The rows of the latest snapshot (greatest `snapshot_at`), dimension columns only.

    The latest instant is found by a one-row aggregate joined back on equality, so
    the plan stays lazy and the one-row side is broadcast by the planner.
    """
    latest = people.agg(F.max(column).alias("_latest"))
    return people.join(latest, people[column] == latest["_latest"], "inner").select(*USERS.columns)


def assert_unique_users(dimension: DataFrame) -> None:
    """Raise `AmbiguousDimension` if any `user_id` occurs more than once."""
    repeated = dimension.groupBy("user_id").count().where(F.col("count") > 1).limit(1)
    if repeated.count():
        raise AmbiguousDimension("the current user dimension repeats a user_id")


def usable_devices(dimension: DataFrame) -> DataFrame:
    """`user_id` and its device as INT, for users whose device is present and in range."""
    return dimension.select(
        "user_id", F.col("device_id").try_cast("int").alias("_repair_device")
    ).where(F.col("_repair_device").isNotNull())


def repair_rows(quarantined: DataFrame, dimension: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Re-key quarantined bronze rows through the dimension.

    Each row is parsed with its device field kept as text; a row matching a user_id
    exactly (case and spaces count) takes that user's device. Rows without a match
    or whose user has no device give nothing. Returns `value`, `device_id`, `steps`,
    `eventtime`, `name`, `p_eventdate` and the `keep` columns. The planner broadcasts
    a small dimension; a large one is joined by shuffle, with skewed keys split by
    adaptive execution.
    """
    parsed = parse_activity(quarantined, quarantine=True, keep=keep)
    devices = usable_devices(dimension)
    joined = parsed.join(devices, parsed["device_id"] == devices["user_id"], "inner")
    return joined.select(
        "value",
        F.col("_repair_device").alias("device_id"),
        "steps", "eventtime", "name", "p_eventdate", *keep,
    )


def unrepairable_rows(quarantined: DataFrame, dimension: DataFrame) -> DataFrame:
    """Quarantined rows that repair cannot fix, with the reason.

    `reason` is 'no_key' when the device field is absent, null or unreadable,
    'unknown_user' when no current user has that exact id, and 'no_device' when every
    matching user lacks a usable device.
    """
    parsed = parse_activity(quarantined, quarantine=True)
    users = dimension.groupBy("user_id").agg(
        F.max(F.col("device_id").try_cast("int").isNotNull()).alias("_has_device")
    )
    joined = parsed.join(users, parsed["device_id"] == users["user_id"], "left")
    reason = (
        F.when(F.col("device_id").isNull(), F.lit("no_key"))
        .when(F.col("user_id").isNull(), F.lit("unknown_user"))
        .when(~F.col("_has_device"), F.lit("no_device"))
    )
    return joined.select(
        "value", F.col("device_id").alias("device_key"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def devices_over_time(people: DataFrame) -> DataFrame:
    """`user_id` and its device in every snapshot, in force `_from` that snapshot `_until` the next one.

    A user to whom a snapshot gives several devices, or none, has no row for it. The window
    runs over one row per snapshot.
    """
    following = F.lead("snapshot_at").over(Window.orderBy("snapshot_at"))
    periods = people.select("snapshot_at").distinct().withColumn("_until", following)
    devices = people.groupBy("snapshot_at", "user_id").agg(
        F.min("device_id").alias("_device"), F.max("device_id").alias("_other"))
    return devices.where("_device = _other").join(periods, "snapshot_at").select(
        "user_id", F.col("_device").try_cast("int").alias("_repair_device"), F.col("snapshot_at").alias("_from"), "_until",
    ).where(F.col("_repair_device").isNotNull())


def repair_rows_in_time(quarantined: DataFrame, people: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Re-key quarantined bronze rows through the snapshot in force when each reading was made.

    `people` holds all snapshots. Columns are those of `repair_rows`. Readings without a time,
    from before the first snapshot, or of a user without exactly one device then give nothing.
    """
    parsed = parse_activity(quarantined, quarantine=True, keep=keep)
    devices = devices_over_time(people)
    in_force = (F.col("eventtime") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("eventtime") < F.col("_until")))
    joined = parsed.join(devices, (parsed["device_id"] == devices["user_id"]) & in_force)
    return joined.select("value", F.col("_repair_device").alias("device_id"), "steps", "eventtime", "name", "p_eventdate", *keep)
