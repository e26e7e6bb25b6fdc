"""The same comparisons over the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from revlake import entrypoints as ep
from revlake.oracle import oracle_queries
from tests.conftest import duck_rows, rows_of

ODD = [
    "stage_reviews",
    "stage_business",
    "stage_users",
    "reviews_deduped",
    "business_monthly_ratings",
    "ingest_incremental",
    "quality_report",
    "refresh_incremental",
    "load_record_counts",
    "exact_duplicate_lines",
    "category_monthly_ratings",
    "user_friend_edges",
    "business_open_hours",
]


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name", ODD)
def test_odd_matches_reference_sql(spark, odd, name):
    assert rows_of(getattr(ep, name)(spark, odd)) == duck_rows(oracle_queries()[name], odd)
