"""The user dimension: snapshots, key audits, deletion requests and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.casts import lenient_int
from siltworks.functions.payloads import parse_activity
from siltworks.operators.catalog import empty_partitions
from siltworks.operators.tables import overwrite_partitions, overwrite_table, staged
from siltworks.schemas import USERS, TableSpec
from siltworks.sources.tables import read_table
from siltworks.workspace import Workspace


class AmbiguousUser(ValueError):
    """A user on the deletion list has several rows in the current dimension."""


def deletion_list(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Current-dimension rows whose user_id equals a requested id exactly, as `user_id`."""
    requested = requests.select("user_id")
    return current.join(requested, "user_id", "left_semi").select("user_id")


def dimension_key_audit(current: DataFrame) -> DataFrame:
    """Users repeated in the current dimension or with a row lacking a device."""
    audit = current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("device_id").isNull()).alias("null_device_rows"),
        F.countDistinct("device_id").alias("distinct_devices"),
    )
    return audit.where((F.col("rows_total") > 1) | (F.col("null_device_rows") > 0))


def snapshot_changes(spark: SparkSession, people: DataFrame) -> DataFrame:
    """Users added, removed, changed or ambiguous between the two latest snapshots.

    Only the two latest snapshot instants come to the driver; the comparison is one
    grouped aggregate per user. NULL equals NULL when comparing fields.
    """
    latest = [r[0] for r in people.select("snapshot_at").distinct()
              .orderBy(F.col("snapshot_at").desc()).limit(2).collect()]
    new_at = latest[0] if latest else None
    old_at = latest[1] if len(latest) > 1 else None
    fields = ("name", "address", "phone_number", "device_id")
    is_new = F.col("snapshot_at") == F.lit(new_at)
    is_old = F.col("snapshot_at") == F.lit(old_at) if old_at is not None else F.lit(False)
    rows = people.where(is_new | is_old)
    per_user = rows.groupBy("user_id").agg(
        F.count_if(is_old).alias("_old"),
        F.count_if(is_new).alias("_new"),
        F.first(F.when(is_old, F.struct(*fields)), ignorenulls=True).alias("_o"),
        F.first(F.when(is_new, F.struct(*fields)), ignorenulls=True).alias("_n"),
    )
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"_o.{f}").eqNullSafe(F.col(f"_n.{f}"))
    change = (
        F.when((F.col("_old") > 1) | (F.col("_new") > 1), F.lit("ambiguous"))
        .when(F.col("_old") == 0, F.lit("added"))
        .when(F.col("_new") == 0, F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return per_user.select("user_id", change.alias("change")).where(F.col("change").isNotNull())


def _require_single_rows(current: DataFrame, deletions: DataFrame) -> None:
    listed = current.join(deletions.select("user_id").distinct(), "user_id", "left_semi")
    if listed.groupBy("user_id").count().where(F.col("count") > 1).limit(1).count():
        raise AmbiguousUser("a user on the deletion list has several current rows")


def _match_keys(bronze: DataFrame) -> DataFrame:
    """Per bronze row, the keys that tie it to a user: device number, user id, and both."""
    parsed = parse_activity(bronze, quarantine=True).select(
        F.col("device_id").alias("_text"),
    ).withColumn("_number", lenient_int(F.col("_text")))
    keys = F.array(
        F.when(F.col("_number").isNotNull(), F.concat(F.lit("d:"), F.col("_number").cast("string"))),
        F.when(F.col("_text").isNotNull(), F.concat(F.lit("u:"), F.col("_text"))),
        F.when(F.col("_number").isNotNull() & F.col("_text").isNotNull(),
               F.concat(F.lit("b:"), F.col("_text"), F.lit("|"), F.col("_number").cast("string"))),
    )
    return parsed.select(F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("key"))


def _user_keys(users: DataFrame) -> DataFrame:
    """Keys of each listed user, weighted so a row matching by both keys counts once."""
    device = F.col("device_id").cast("string")
    by_device = users.where(F.col("device_id").isNotNull()).select(
        F.concat(F.lit("d:"), device).alias("key"), "user_id", F.lit(1).alias("weight"))
    by_id = users.select(F.concat(F.lit("u:"), F.col("user_id")).alias("key"), "user_id",
                         F.lit(1).alias("weight"))
    both = users.where(F.col("device_id").isNotNull()).select(
        F.concat(F.lit("b:"), F.col("user_id"), F.lit("|"), device).alias("key"), "user_id",
        F.lit(-1).alias("weight"))
    return by_device.unionByName(by_id).unionByName(both)


def deletion_impact(deletions: DataFrame, current: DataFrame, requests: DataFrame,
                    bronze: DataFrame) -> DataFrame:
    """Per listed user: current device, deletion requests and bronze readings that are theirs.

    A bronze reading is theirs when its integer device field equals the user's device
    or its text device field equals the user id; each reading counts once. One
    equi-join on match keys does this without a row id: the key for "both" carries
    weight -1, cancelling a reading counted by both keys.
    """
    _require_single_rows(current, deletions)
    users = deletions.select("user_id").distinct().join(
        current.select("user_id", "device_id"), "user_id", "left")
    asked = requests.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    matched = _match_keys(bronze).join(_user_keys(users), "key", "inner").groupBy("user_id").agg(
        F.sum("weight").cast("bigint").alias("bronze_rows"))
    return users.join(asked, "user_id", "left").join(matched, "user_id", "left").select(
        "user_id", "device_id",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
    )


def _erase_from(spark: SparkSession, workspace: Workspace, spec: TableSpec, path: str, keep: DataFrame,
                erased: DataFrame) -> None:
    """Rewrite the partitions that hold erased rows with the rows of `keep`, and empty those without any."""
    part = F.col(spec.partition_by)
    touched = {tuple(row) for row in erased.select(*spec.partition_columns).distinct().collect()}
    if not touched:
        return
    values = {partition[0] for partition in touched}
    here = part.isin([value for value in values if value is not None])
    keep = keep.where(here | part.isNull() if None in values else here)
    left = {tuple(row) for row in keep.select(*spec.partition_columns).distinct().collect()}
    overwrite_partitions(keep, spec, path)
    # Overwriting by rows leaves a partition alone that no row is left for.
    emptied = sorted(touched - left, key=str)
    if emptied:
        empty_partitions(spark, workspace, spec, path, emptied)
    spark.catalog.refreshByPath(path)


def _owned_rows(bronze: DataFrame, users: DataFrame, parts: list[str]) -> DataFrame:
    """`_row_id` and partition columns of the bronze rows that carry a user's device number or id."""
    keyed = parse_activity(bronze, quarantine=True, keep=("_row_id", *parts)).select(
        "_row_id", *parts, F.col("device_id").alias("_text"), lenient_int(F.col("device_id")).alias("_number"))
    devices = users.select(F.col("device_id").try_cast("int").alias("_number")).distinct()
    ids = users.select(F.col("user_id").alias("_text")).distinct()
    numbered, texts = keyed.where("_number IS NOT NULL"), keyed.where("_text IS NOT NULL")
    owned = numbered.join(devices, "_number", "left_semi").select("_row_id", *parts).unionByName(
        texts.join(ids, "_text", "left_semi").select("_row_id", *parts))
    return owned.distinct()


def erase_users(spark: SparkSession, workspace: Workspace, deletions: DataFrame,
                bronze_spec: TableSpec, bronze_path: str, silver_spec: TableSpec,
                silver_path: str) -> DataFrame:
    """Erase listed users from the dimension, bronze and silver; report rows removed per table.

    Bronze readings are erased by device number or user id as in `deletion_impact`;
    silver rows by device number. Only partitions holding erased rows are rewritten,
    and what is staged on the way is emptied again.
    """
    current = read_table(spark, USERS, workspace.users)
    listed = deletions.select("user_id").distinct()

    def sizes() -> dict[str, int]:
        return {
            "users": read_table(spark, USERS, workspace.users).count(),
            "bronze": read_table(spark, bronze_spec, bronze_path).count(),
            "silver": read_table(spark, silver_spec, silver_path).count(),
        }

    before = sizes()
    gone = current.join(listed, "user_id", "left_semi").select("user_id", "device_id")
    with staged(gone, workspace, "erased-users") as gone:
        bronze = read_table(spark, bronze_spec, bronze_path, technical=True)
        with staged(_owned_rows(bronze, gone, bronze_spec.partition_columns), workspace, "erased-rows") as owned:
            _erase_from(spark, workspace, bronze_spec, bronze_path,
                        bronze.join(owned.select("_row_id"), "_row_id", "left_anti"), owned)

        silver = read_table(spark, silver_spec, silver_path, technical=True)
        devices = gone.select(F.col("device_id").try_cast("int").alias("device_id")).distinct()
        _erase_from(spark, workspace, silver_spec, silver_path,
                    silver.join(devices, "device_id", "left_anti"), silver.join(devices, "device_id", "left_semi"))

        remaining = current.join(gone.select("user_id"), "user_id", "left_anti").select(*USERS.columns)
        with staged(remaining, workspace, "users-kept") as remaining:
            overwrite_table(remaining, USERS, workspace.users)
        spark.catalog.refreshByPath(workspace.users)

    after = sizes()
    rows = [(name, before[name], before[name] - after[name], after[name]) for name in before]
    return spark.createDataFrame(
        rows, "table_name STRING, rows_before BIGINT, rows_erased BIGINT, rows_after BIGINT")
