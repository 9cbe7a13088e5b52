"""Record types: how a payload is parsed, which column is its key, where it is stored."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.payloads import parse_activity, parse_movies
from siltworks.schemas import (
    ACTIVITY_BRONZE,
    ACTIVITY_SILVER,
    MOVIE_BRONZE,
    MOVIE_SILVER,
    TableSpec,
)


@dataclass(frozen=True)
class RecordSpec:
    """One record type of the refinery.

    `parse(df, keep)` turns the `value` payloads of `df` into typed columns, carrying
    the `keep` columns along. A parsed row with a NULL `key` is quarantined.
    """

    name: str
    bronze: TableSpec
    silver: TableSpec
    key: str
    parse: Callable[[DataFrame, tuple[str, ...]], DataFrame]


ACTIVITY = RecordSpec(
    "activity", ACTIVITY_BRONZE, ACTIVITY_SILVER, "device_id",
    lambda df, keep=(): parse_activity(df, keep=keep),
)
MOVIES = RecordSpec(
    "movies", MOVIE_BRONZE, MOVIE_SILVER, "movie_id",
    lambda df, keep=(): parse_movies(df, keep=keep),
)


def split_clean_quarantine(parsed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Two disjoint, exhaustive sets: rows whose key is present, and rows whose key is NULL."""
    return parsed.where(F.col(key).isNotNull()), parsed.where(F.col(key).isNull())


def label_side(parsed: DataFrame, key: str) -> DataFrame:
    """The parsed rows with `side` = 'clean' or 'quarantine' by whether the key is present."""
    side = F.when(F.col(key).isNotNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    return parsed.withColumn("side", side)


def target_status(key: str) -> F.Column:
    """'loaded' for a row with a usable key, 'quarantined' otherwise."""
    return F.when(F.col(key).isNotNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
