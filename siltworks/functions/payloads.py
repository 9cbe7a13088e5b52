"""Parsing of raw JSON payloads into typed record columns.

A payload is accepted only when it is one complete JSON object; blank, truncated and
non-object lines give NULL for every field. Keys are matched case-sensitively and
unknown keys are ignored. A field whose JSON value has the wrong type is NULL while
the other fields survive (Spark's permissive `from_json`).

Each parse is a chain of projections: the struct is built once in one projection
and its fields are read in the next. Short scans before it see to it that the text
is one object and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.casts import leading_date, lenient_int, utc_date, utc_timestamp
from siltworks.schemas import ACTIVITY_PAYLOAD_DDL, MOVIE_PAYLOAD_DDL, MOVIE_TEXT_FIELDS

_PARSED = "_payload"

# Text without inner brackets: the only one that closes is its last character, so nothing can follow the object.
_FLAT_OBJECT = r"^\{[^{}\[\]]*\}\z"


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object, with nothing before or after it."""
    # Counting stops at the first bracket that closes the array, so text after a bracket of
    # the payload's own would go unseen. One more element is counted only without such a bracket.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.json_object_keys(text).isNotNull() & (text.rlike(_FLAT_OBJECT) | (alone & followed))


def parse_object(text: Column, ddl: str) -> Column:
    """Parse a JSON object against a DDL schema; NULL struct for anything else."""
    return F.when(is_json_object(text), F.from_json(text, ddl))


def key_text(parsed: Column, value: Column, name: str) -> Column:
    """A key field as the digits delivered.

    `from_json` writes large fractional numbers with an exponent; those are read again as
    a variant, which keeps the digits.
    """
    digits = F.try_variant_get(F.try_parse_json(value), f"$.{name}", "string")
    return F.when(parsed.rlike(r"^-?\d\.\d+E-?\d+$"), F.coalesce(digits, parsed)).otherwise(parsed)


def parse_activity(df: DataFrame, quarantine: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed activity columns from the `value` payload of each row.

    Output columns: `value`, `device_id`, `steps`, `eventtime`, `name`, `p_eventdate`,
    then any `keep` columns of the input. `device_id` is a lenient INT; with
    ``quarantine=True`` it stays the text as delivered so it can be looked up.
    """
    payload = df.select("value", *keep, parse_object(F.col("value"), ACTIVITY_PAYLOAD_DDL).alias(_PARSED))
    device = key_text(F.col(f"{_PARSED}.device_id"), F.col("value"), "device_id")
    fields = F.struct(
        (device if quarantine else lenient_int(device)).alias("device_id"),
        F.col(f"{_PARSED}.steps").alias("steps"),
        utc_timestamp(F.col(f"{_PARSED}.time")).alias("eventtime"),
        F.col(f"{_PARSED}.name").alias("name"),
    )
    # Spark moves filters below plain columns, and would parse each text again for them, but not below `inline`.
    typed = payload.select("value", F.inline(F.array(fields)), *keep)
    return typed.select(
        "value", "device_id", "steps", "eventtime", "name",
        utc_date(F.col("eventtime")).alias("p_eventdate"), *keep,
    )


# Parsed movie columns, in order: the payload, the text fields with `Id` read as the
# integer `movie_id` and the two dates typed, then the genres JSON text.
PARSED_MOVIE_COLUMNS = [
    "value", "BackdropUrl", "Budget", "CreatedBy", "CreatedDate", "movie_id", "ImdbUrl",
    "OriginalLanguage", "Overview", "PosterUrl", "Price", "ReleaseDate", "Revenue",
    "RunTime", "Tagline", "Title", "TmdbUrl", "UpdatedBy", "UpdatedDate", "genres",
]


def parse_movies(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed movie columns (see `PARSED_MOVIE_COLUMNS`) from the `value` payload.

    Every field is text: strings as themselves, numbers as their numeric text and
    `genres` as its JSON text. `movie_id` is the integer part of `Id`, NULL when it is
    not a number in the INT range; `CreatedDate` and `ReleaseDate` are the leading
    yyyy-MM-dd of their text.
    """
    payload = df.select("value", *keep, parse_object(F.col("value"), MOVIE_PAYLOAD_DDL).alias(_PARSED))

    def field(name: str) -> Column:
        return F.col(f"{_PARSED}.`{name}`")

    typed = {name: field(name) for name in MOVIE_TEXT_FIELDS}
    typed["CreatedDate"] = leading_date(field("CreatedDate"))
    typed["ReleaseDate"] = leading_date(field("ReleaseDate"))
    typed["movie_id"] = lenient_int(key_text(field("Id"), F.col("value"), "Id"))
    columns = [F.col("value")] + [typed[c].alias(c) for c in PARSED_MOVIE_COLUMNS[1:]]
    return payload.select(*columns, *keep)
