"""revlake: a Spark-native lake and analytics pipeline for business reviews.

Raw exports (JSON lines) are staged into Parquet, newly delivered review files
are ingested once per name with a ledger, the latest version of every review
is kept, monthly ratings per business are built and refreshed by
delete-and-insert, and data-quality checks gate every run.  All of the heavy
lifting is expressed with DataFrame operations so Catalyst plans it.
"""

__version__ = "0.1.0"
