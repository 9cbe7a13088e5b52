"""Declared schemas of every payload and table, as DDL strings.

Schemas are declared, never inferred: inference costs an extra pass over the data
and makes a table's shape depend on whichever records happen to be in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

# Fields read from an activity reading's JSON line. Lines also carry `day`, `month`
# and `hour`, which repeat `time` and are not parsed.
ACTIVITY_FIELDS = ("time", "name", "device_id", "steps", "day", "month", "hour")
ACTIVITY_PAYLOAD_DDL = "time STRING, name STRING, device_id STRING, steps INT"

# Fields of one movie object; every field is read as text, `genres` as its JSON text.
MOVIE_TEXT_FIELDS = (
    "BackdropUrl", "Budget", "CreatedBy", "CreatedDate", "Id", "ImdbUrl",
    "OriginalLanguage", "Overview", "PosterUrl", "Price", "ReleaseDate", "Revenue",
    "RunTime", "Tagline", "Title", "TmdbUrl", "UpdatedBy", "UpdatedDate", "genres",
)
MOVIE_PAYLOAD_DDL = ", ".join(f"`{name}` STRING" for name in MOVIE_TEXT_FIELDS)

# One movie object inside a source document, with the value types the documents use.
MOVIE_ELEMENT_DDL = (
    "BackdropUrl STRING, Budget BIGINT, CreatedBy STRING, CreatedDate STRING, Id BIGINT, "
    "ImdbUrl STRING, OriginalLanguage STRING, Overview STRING, PosterUrl STRING, "
    "Price DOUBLE, ReleaseDate STRING, Revenue BIGINT, RunTime BIGINT, Tagline STRING, "
    "Title STRING, TmdbUrl STRING, UpdatedBy STRING, UpdatedDate STRING, "
    "genres ARRAY<STRUCT<id: BIGINT, name: STRING>>"
)
MOVIE_DOCUMENT_DDL = f"movie ARRAY<STRUCT<{MOVIE_ELEMENT_DDL}>>"

BRONZE_DDL = (
    "datasource STRING, ingesttime TIMESTAMP, value STRING, status STRING, p_ingestdate DATE"
)
SILVER_ACTIVITY_DDL = (
    "device_id INT, steps INT, eventtime TIMESTAMP, name STRING, p_eventdate DATE"
)
SILVER_MOVIES_DDL = (
    "BackdropUrl STRING, Budget STRING, CreatedBy STRING, CreatedDate DATE, movie_id INT, "
    "ImdbUrl STRING, OriginalLanguage STRING, Overview STRING, PosterUrl STRING, "
    "Price STRING, ReleaseDate DATE, Revenue STRING, RunTime STRING, Tagline STRING, "
    "Title STRING, TmdbUrl STRING, UpdatedBy STRING, UpdatedDate STRING"
)
USERS_DDL = "name STRING, address STRING, phone_number STRING, user_id STRING, device_id BIGINT"
DELETIONS_DDL = "user_id STRING"
LANDING_DDL = f"movies STRUCT<{MOVIE_ELEMENT_DDL}>"

# Technical columns. Readers and schema checks leave them out; they make reruns safe.
#   _source_file    raw file a bronze row came from (NULL for adopted rows)
#   _row_id         unique id of a bronze row, assigned once when it is written
#   _batch          the ingest that wrote a bronze row; second partition level of bronze
#   _bronze_row_id  the bronze row a silver row came from
#   _origin         'parse' for rows loaded directly, 'repair' for repaired rows
#   _load           the load that appended a silver row
BRONZE_TECHNICAL_DDL = "_source_file STRING, _row_id STRING, _batch STRING"
SILVER_TECHNICAL_DDL = "_bronze_row_id STRING, _origin STRING, _load STRING"


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its contract columns, partition column and hidden technical columns.

    `batch_by` names a technical column that divides each partition once more, so that
    the rows of one batch can be rewritten alone.
    """

    name: str
    ddl: str
    partition_by: str | None = None
    technical_ddl: str = ""
    batch_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def partition_columns(self) -> list[str]:
        return [name for name in (self.partition_by, self.batch_by) if name]

    @property
    def technical_columns(self) -> list[str]:
        return StructType.fromDDL(self.technical_ddl).fieldNames() if self.technical_ddl else []

    @property
    def stored_schema(self) -> StructType:
        ddl = self.ddl + (", " + self.technical_ddl if self.technical_ddl else "")
        return StructType.fromDDL(ddl)


ACTIVITY_BRONZE = TableSpec("activity_bronze", BRONZE_DDL, "p_ingestdate", BRONZE_TECHNICAL_DDL, "_batch")
MOVIE_BRONZE = TableSpec("movie_bronze", BRONZE_DDL, "p_ingestdate", BRONZE_TECHNICAL_DDL, "_batch")
ACTIVITY_SILVER = TableSpec(
    "activity_silver", SILVER_ACTIVITY_DDL, "p_eventdate", SILVER_TECHNICAL_DDL
)
MOVIE_SILVER = TableSpec("movie_silver", SILVER_MOVIES_DDL, "CreatedDate", SILVER_TECHNICAL_DDL)
USERS = TableSpec("users", USERS_DDL)
DELETIONS = TableSpec("deletions", DELETIONS_DDL)
LANDING = TableSpec("movie_landing", LANDING_DDL)
