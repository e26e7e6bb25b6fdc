"""A real landing folder of JSON-lines files, captured and ingested run by run."""

from __future__ import annotations

import datetime as dt
import os

from revlake.plans.ingest import LandingIngest
from revlake.session import Workspace
from revlake.sources.landing import capture_deliveries, captured_tables
from revlake.sources.lake import read_lake


def _write(folder, name, lines, mtime=None):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + ("\n" if lines else ""))
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _ok(rid):
    # Made-up review line for the test.
    return f'{{"review_id": "{rid}", "business_id": "b", "user_id": "u", "stars": 5, "date": "2021-12-30 10:00:00"}}'


def test_folder_runs(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    ws = Workspace.create(spark, "t_folder")
    tables = ws.path("captured")
    clock = dt.datetime(2022, 1, 1, 6)
    old = (dt.datetime(2020, 1, 1) - dt.datetime(1970, 1, 1)).total_seconds()

    _write(str(folder), "reviews_1.json", [_ok("a"), "   ", _ok("b")], mtime=old)  # old mtime still ingested
    _write(str(folder), "reviews_empty.json", [])
    _write(str(folder), "notes.txt", ["not a review file"])
    assert capture_deliveries(spark, str(folder), tables, 1) == 3
    listing, lines = captured_tables(spark, tables)
    job = LandingIngest(spark, listing, lines, ws.path("ingest"), ws.lake)
    job.run(1, clock)

    assert capture_deliveries(spark, str(folder), tables, 2) == 0  # nothing new
    _write(str(folder), "reviews_bad.json", [_ok("c"), '{"review_id": "d", "te'])
    assert capture_deliveries(spark, str(folder), tables, 2) == 1
    listing, lines = captured_tables(spark, tables)
    job = LandingIngest(spark, listing, lines, ws.path("ingest"), ws.lake)
    job.run(2, clock)

    _write(str(folder), "reviews_bad.json", [_ok("c")])  # fixed re-delivery
    assert capture_deliveries(spark, str(folder), tables, 3) == 1
    listing, lines = captured_tables(spark, tables)
    job = LandingIngest(spark, listing, lines, ws.path("ingest"), ws.lake)
    job.run(3, clock)

    ledger = sorted((r["filename"], r["record_count"]) for r in job.ledger().collect())
    assert ledger == [("reviews_1.json", 2), ("reviews_bad.json", 1), ("reviews_empty.json", 0)]
    assert sorted(r["review_id"] for r in read_lake(spark, ws.lake).collect()) == ["a", "b", "c"]
    assert sorted(os.listdir(folder)) == ["notes.txt", "reviews_1.json", "reviews_bad.json", "reviews_empty.json"]
