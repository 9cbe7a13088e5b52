"""Column expressions: lenient casts and JSON payload parsing."""

from siltworks.functions.casts import leading_date, lenient_int, utc_date, utc_hour, utc_timestamp
from siltworks.functions.payloads import (
    PARSED_MOVIE_COLUMNS,
    is_json_object,
    parse_activity,
    parse_movies,
    parse_object,
)

__all__ = [
    "PARSED_MOVIE_COLUMNS",
    "is_json_object",
    "leading_date",
    "lenient_int",
    "parse_activity",
    "parse_movies",
    "parse_object",
    "utc_date",
    "utc_hour",
    "utc_timestamp",
]
