"""Column expressions shared by the staging, model and analytics layers."""

from revlake.functions.json_lines import (
    is_blank,
    json_field,
    json_object,
    json_string,
    json_type,
    lenient_double,
    lenient_int,
    lenient_long,
)
from revlake.functions.time import (
    month_start,
    parse_review_ts,
    reprocess_cutoff,
    utc_stamp,
)

__all__ = [
    "is_blank",
    "json_field",
    "json_object",
    "json_string",
    "json_type",
    "lenient_double",
    "lenient_int",
    "lenient_long",
    "month_start",
    "parse_review_ts",
    "reprocess_cutoff",
    "utc_stamp",
]
