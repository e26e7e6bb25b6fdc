"""File-name rules of the landing folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing files taken by the ingest: the glob reviews_*.json* (case-sensitive).
REVIEW_FILE_GLOB = "reviews_*.json*"
REVIEW_FILE_PATTERN = r"^reviews_.*\.json.*$"


def matches_review_file(name: Column | str) -> Column:
    """True when a base file name matches ``reviews_*.json*``."""
    name = F.col(name) if isinstance(name, str) else name
    return name.rlike(f"(?s){REVIEW_FILE_PATTERN}")
