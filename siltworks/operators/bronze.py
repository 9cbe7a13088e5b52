"""Bronze ingest: raw lines plus ingestion metadata, appended untouched."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.tables import append_checked, create_table
from siltworks.schemas import TableSpec


def as_utc(instant: datetime | None) -> datetime:
    """The instant as an aware UTC datetime; `None` means now, naive means UTC."""
    if instant is None:
        return datetime.now(timezone.utc)
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def new_row_ids() -> Column:
    """A unique id for each row written: random text shared by one write, and a number.

    Stored tables keep the shared text once, where wholly random ids take more room than many a payload.
    """
    return F.concat(F.lit(f"{uuid.uuid4().hex[:16]}-"), F.monotonically_increasing_id().cast("string"))


def add_ingest_metadata(raw: DataFrame, ingest_time: datetime | None = None,
                        datasource: str | None = None, batch: str | None = None) -> DataFrame:
    """Bronze rows for raw lines: `datasource`, `ingesttime`, `value`, `status`='new', `p_ingestdate`.

    One instant stamps the whole run and `p_ingestdate` is its UTC date. Each row
    also gets its raw `_source_file` (when the input has one), a unique `_row_id`,
    assigned once when the row is written, and the name of its `_batch` (default: a new one).
    Batch names name folders, so they must not read as numbers: Spark would list '12e4' as 120000.
    """
    when = as_utc(ingest_time)
    source = F.col("_source_file") if "_source_file" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        F.lit(datasource).cast("string").alias("datasource"),
        F.lit(when).cast("timestamp").alias("ingesttime"),
        F.col("value"),
        F.lit("new").alias("status"),
        F.lit(when.date()).alias("p_ingestdate"),
        source.alias("_source_file"),
        new_row_ids().alias("_row_id"),
        F.lit(batch or f"run-{uuid.uuid4().hex[:12]}").alias("_batch"),
    )


def ingest_lines(spark: SparkSession, raw: DataFrame, spec: TableSpec, path: str,
                 ingest_time: datetime | None = None, datasource: str | None = None,
                 batch: str | None = None) -> None:
    """Append raw lines (`value`, optional `_source_file`) to bronze with status 'new'.

    Nothing is parsed, trimmed or deduplicated. All rows of a run share one
    `p_ingestdate` and `_batch`, so each task writes a single file and no shuffle is needed.
    """
    create_table(spark, spec, path)
    append_checked(add_ingest_metadata(raw, ingest_time, datasource, batch), spec, path, rebalance=False)


def adopt_bronze(spark: SparkSession, rows: DataFrame, spec: TableSpec, path: str) -> None:
    """Store bronze rows written by earlier loads as a working bronze table.

    The rows keep all five columns; each gets a `_row_id` so later loads can be
    rerun safely. The table is partitioned by `p_ingestdate` like any bronze table.
    """
    create_table(spark, spec, path)
    adopted = rows.select(
        *spec.columns,
        F.lit(None).cast("string").alias("_source_file"),
        new_row_ids().alias("_row_id"),
        F.lit("adopted").alias("_batch"),
    )
    append_checked(adopted, spec, path)
