"""Reports over the refinery's tables: activity statistics, load tracking and feed audits.

All aggregations are grouped aggregates that Spark combines map-side before the
shuffle, so a device or payload that holds a large share of all rows is reduced in
every task before it meets the others. Distinct counts that only need an estimate
use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siltworks.functions.casts import utc_hour
from siltworks.functions.payloads import is_json_object, parse_activity


# --- silver activity -------------------------------------------------------------

def device_step_stats(silver: DataFrame) -> DataFrame:
    """Per device: readings, readings with steps, mean, sample stddev and max of steps."""
    return silver.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("steps").alias("step_readings"),
        F.avg("steps").alias("mean_steps"),
        F.stddev_samp("steps").alias("stddev_steps"),
        F.max("steps").alias("max_steps"),
    )


def daily_steps(silver: DataFrame) -> DataFrame:
    """Per device and event day (NULL day its own group): readings and total steps."""
    return silver.groupBy("device_id", "p_eventdate").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("steps").cast("bigint").alias("total_steps"),
    )


def hourly_profile(silver: DataFrame) -> DataFrame:
    """Per UTC hour of day of `eventtime`: readings, total steps and distinct devices."""
    timed = silver.where(F.col("eventtime").isNotNull()).select(
        utc_hour(F.col("eventtime")).alias("hour_of_day"), "steps", "device_id"
    )
    return timed.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("steps").cast("bigint").alias("total_steps"),
        F.countDistinct("device_id").alias("devices"),
    )


def daily_active_devices(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per event day: exact readings and an HLL estimate of distinct devices.

    The sketch keeps exact coupons while a day has few devices and stays within a
    fraction of a percent (lgK 14) when it has many; sketches merge map-side, so
    no device id is shuffled.
    """
    days = silver.where(F.col("p_eventdate").isNotNull())
    return days.groupBy("p_eventdate").agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k)).alias("active_devices"),
    )


def daily_step_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per event day: count and approximate 50th, 90th and 99th percentile of steps.

    `percentile_approx` returns values from the data whose rank is within n/accuracy
    of the exact rank; its summaries merge map-side.
    """
    rows = silver.where(F.col("steps").isNotNull() & F.col("p_eventdate").isNotNull())
    q = rows.groupBy("p_eventdate").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("steps", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "p_eventdate", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def distinct_with_copies(silver: DataFrame) -> DataFrame:
    """The distinct silver rows (NULL equal to NULL) with the number of copies of each."""
    columns = ["device_id", "steps", "eventtime", "name", "p_eventdate"]
    return silver.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def interpolate_broken(silver: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Repair broken readings (steps = -1) from the device's nearest valid readings.

    For each broken reading with an event time: `prev_steps` is the valid reading
    (steps >= 0) with the greatest strictly earlier time, `next_steps` the one with
    the least strictly later time, the greatest steps winning a tie in time.
    `repaired_steps` is the floor of their mean, or the one that exists.

    Readings are windowed per (device, time bucket) first, so a device that sends a large
    share of all readings is spread over many tasks. The window per device, which finds
    neighbours in other buckets, runs over the broken readings and the first and last
    valid ones of each bucket only. So each reading moves between tasks twice at most.
    """
    steps, time = F.col("steps"), F.col("eventtime")
    broken, valid = steps == -1, steps >= 0

    def nearest(window: WindowSpec, order: Column) -> Column:
        # Broken readings come before valid ones of the same time, which are not their neighbours.
        # Spark recomputes a frame that ends at the last row for every row, so what follows a
        # reading is what comes before it in descending order.
        before = window.orderBy(order, "steps").rowsBetween(Window.unboundedPreceding, -1)
        return F.last(F.when(valid, steps), ignorenulls=True).over(before)

    bucket = Window.partitionBy("device_id", "_bucket")
    edges = silver.where(time.isNotNull() & (broken | valid)).select(
        "device_id", "steps", "eventtime", F.floor(F.unix_micros(time) / (bucket_seconds * 1_000_000)).alias("_bucket"),
    ).select(
        "device_id", "steps", "eventtime",
        F.when(broken, nearest(bucket, F.asc("eventtime"))).alias("_prev_in"),
        F.when(broken, nearest(bucket, F.desc("eventtime"))).alias("_next_in"),
        F.min(F.when(valid, time)).over(bucket).alias("_first"),
        F.max(F.when(valid, time)).over(bucket).alias("_last"),
    ).where(broken | (time == F.col("_first")) | (time == F.col("_last"))).drop("_first", "_last")

    device = Window.partitionBy("device_id")
    found = edges.select(
        "device_id", "steps", "eventtime",
        F.coalesce("_prev_in", nearest(device, F.asc("eventtime"))).alias("prev_steps"),
        F.coalesce("_next_in", nearest(device, F.desc("eventtime"))).alias("next_steps"),
    ).where(broken)
    prev, nxt = F.col("prev_steps"), F.col("next_steps")
    repaired = F.when(prev.isNotNull() & nxt.isNotNull(), F.floor((prev.cast("bigint") + nxt) / 2).cast("int")) \
        .otherwise(F.coalesce(prev, nxt))
    return found.select("device_id", "eventtime", "prev_steps", "next_steps", repaired.alias("repaired_steps"))


def reading_gaps(silver: DataFrame, longer_than: int = 24 * 3600) -> DataFrame:
    """Stretches of more than `longer_than` seconds in which a device sent no valid reading.

    A reading is valid if it has a time and steps of 0 or more. A gap without an end runs
    to the latest valid reading of any device. Readings in one bucket of that length are never
    further apart, so the first and last time of each device and bucket are all that is
    needed, and the window runs over these few rows instead of a device's readings.
    """
    length = longer_than * 1_000_000
    valid = silver.where((F.col("steps") >= 0) & F.col("eventtime").isNotNull()).withColumn("_t", F.unix_micros("eventtime"))
    buckets = valid.groupBy("device_id", F.floor(F.col("_t") / max(1, length)).alias("_bucket")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    latest = buckets.agg(F.max("_last")).first()[0]
    following = F.lead("_first").over(Window.partitionBy("device_id").orderBy("_bucket"))
    gaps = buckets.select("device_id", "_last", following.alias("_next"))
    length_us = F.coalesce("_next", F.lit(latest).cast("bigint")) - F.col("_last")
    return gaps.where(length_us > length).select(
        "device_id",
        F.timestamp_micros("_last").alias("gap_start"),
        F.timestamp_micros("_next").alias("gap_end"),
        F.floor(length_us / 1_000_000).cast("bigint").alias("gap_seconds"),
    )


def partition_profile(rows_with_file: DataFrame, partition: str) -> DataFrame:
    """Per partition value: rows, data files and distinct devices.

    `rows_with_file` carries each row's `_file`; many small files or one oversized
    partition show up here before they slow down readers.
    """
    return rows_with_file.groupBy(partition).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_file").alias("files"),
        F.countDistinct("device_id").alias("devices"),
    )


# --- bronze ----------------------------------------------------------------------

def quarantine_backlog(bronze: DataFrame, current: DataFrame) -> DataFrame:
    """Quarantined rows per ingest date, split by what repair would do with them now.

    `repairable` rows carry the exact id of a current user with a device; the others
    are counted by reason: no device key, an unknown user id, or a user without a
    device. The dimension is reduced to one row per user first, so a repeated user
    id cannot count a reading twice.
    """
    quarantined = bronze.where(F.col("status") == "quarantined")
    parsed = parse_activity(quarantined, quarantine=True, keep=("p_ingestdate",))
    users = current.groupBy("user_id").agg(
        F.max(F.col("device_id").try_cast("int").isNotNull()).alias("_has_device"))
    joined = parsed.join(users, parsed["device_id"] == users["user_id"], "left")
    key = F.col("device_id")
    return joined.groupBy("p_ingestdate").agg(
        F.count(F.lit(1)).alias("quarantined_rows"),
        F.count_if(F.col("_has_device")).alias("repairable"),
        F.count_if(key.isNull()).alias("no_key"),
        F.count_if(key.isNotNull() & F.col("user_id").isNull()).alias("unknown_user"),
        F.count_if(~F.col("_has_device")).alias("no_device"),
    )


def bronze_status_counts(bronze: DataFrame) -> DataFrame:
    """Per ingest date and status: rows and distinct payloads."""
    return bronze.groupBy("p_ingestdate", "status").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.countDistinct("value").alias("distinct_values"),
    )


def quarantine_rate(bronze: DataFrame) -> DataFrame:
    """Per datasource label (NULL its own group): the share of settled rows quarantined."""
    counted = bronze.groupBy("datasource").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("status") == "quarantined").alias("quarantined"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
    )
    settled = F.col("quarantined") + F.col("loaded")
    return counted.withColumn(
        "quarantine_share",
        F.when(settled > 0, F.col("quarantined").cast("double") / settled),
    )


def duplicate_payloads(bronze: DataFrame) -> DataFrame:
    """Payloads in two or more bronze rows: copies, sorted distinct statuses, ingest dates."""
    grouped = bronze.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.countDistinct("p_ingestdate").alias("ingest_dates"),
    )
    return grouped.where(F.col("copies") >= 2)


# --- raw feeds -------------------------------------------------------------------

def _blank(value: F.Column) -> F.Column:
    return value.rlike(r"^\s*$")


def raw_line_counts(lines: DataFrame, table_name: str) -> DataFrame:
    """One row for a feed: all lines, non-NULL values and blank lines."""
    return lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("value").alias("non_null_values"),
        F.count_if(_blank(F.col("value"))).alias("blank_lines"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def raw_file_inventory(lines: DataFrame) -> DataFrame:
    """Per raw file: lines, blank lines, malformed lines, lines with a usable key, landing time."""
    parsed = parse_activity(lines, keep=("file_name", "landed_at"))
    blank = F.coalesce(_blank(F.col("value")), F.lit(False))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & ~F.coalesce(is_json_object(F.col("value")), F.lit(False))).alias("malformed_lines"),
        F.count_if(F.col("device_id").isNotNull()).alias("usable_key_lines"),
        F.min("landed_at").alias("landed_at"),
    )


#: The JSON type of a value by the first word of its variant type; all others are numbers.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def field_inventory(lines: DataFrame, feed: str, declared: list[str]) -> DataFrame:
    """Every top-level field that a feed delivers, by JSON type, and whether its schema declares it.

    The fields are found in the data: each line that is one JSON object is read without a
    schema and gives one small row for each of its fields, counted where it lies. Names are
    taken as delivered. An object that repeats a name is unreadable and does not count.
    """
    objects = lines.where(is_json_object(F.col("value"))).select(F.try_parse_json("value").alias("_object"))
    fields = objects.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("_object").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(word) for pair in _JSON_TYPES.items() for word in pair])
    counted = fields.groupBy(
        F.col("key").alias("field"), F.coalesce(F.try_element_at(names, kind), F.lit("number")).alias("json_type"),
    ).agg(F.count("*").alias("lines"))
    return counted.select(F.lit(feed).alias("feed"), "field", "json_type", "lines", F.col("field").isin(declared).alias("declared"))


def late_readings(lines: DataFrame, delay_seconds: int = 24 * 3600) -> DataFrame:
    """Lines whose landing came more than `delay_seconds` after their event time."""
    parsed = parse_activity(lines, keep=("file_name", "line_no", "landed_at"))
    delay_us = F.unix_micros("landed_at") - F.unix_micros("eventtime")
    late = parsed.where(F.col("eventtime").isNotNull()).withColumn("_delay_us", delay_us).where(
        F.col("_delay_us") > F.lit(delay_seconds * 1_000_000)
    )
    return late.select(
        "file_name", "line_no", "device_id", "eventtime", "landed_at",
        F.floor(F.col("_delay_us") / 1_000_000).cast("bigint").alias("delay_seconds"),
    )
