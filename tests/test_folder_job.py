"""Scheduled invocations over real files: stops at every step, odd files, and the versions readers see."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from revlake.plans import jobs, staging
from revlake.plans.export_files import stage_export_files
from revlake.schemas import LEDGER_SCHEMA
from revlake.session import Workspace
from revlake.sources.lake import read_lake

CLOCKS = {r: dt.datetime(2022, 1, r, 6) for r in (1, 2, 3)}


def review(i, **fields):
    """A made-up review line."""
    row = {"review_id": f"r{i}", "user_id": "u", "business_id": "b", "stars": 4, "useful": 1, "funny": 0, "cool": 0}
    return json.dumps({**row, "text": "fine", "date": f"2021-12-{i % 28 + 1:02d} 10:00:00", **fields}, ensure_ascii=False)


# Made up: a separator inside a text, CRLF, a malformed line, an empty file, and names with special characters.
DELIVERIES = {
    1: {"reviews_a [1].json": review(1, text="one line") + "\r\n\r\n" + review(2) + "\n", "notes.json": review(90)},
    2: {"reviews_bad.json": review(3) + '\n{"review_id": "r4', "reviews_empty.jsonl": "", "reviews_known.json": review(91)},
    3: {"reviews_bad.json": review(3) + "\n" + review(4, date=None), "reviews_a [1].json": review(92)},
}


STEPS = ("parsed", "planned", "appended", "archived", "recorded", "done")


class Stopped(RuntimeError):
    pass


def run_all(spark, folder, stops=()):
    """Three invocations; the second and third are stopped once at each of the steps and started again."""
    ws = Workspace.create(spark, "folder_job")
    landing = folder / "landing"
    landing.mkdir(parents=True)
    lines = spark.createDataFrame([(review(0),)], "line string")
    staging.stage_reviews(lines, ws.lake)
    staging.stage_business(spark, spark.createDataFrame([('{"business_id": "b", "name": "B"}',)], "line string"), ws.business)
    staging.stage_users(spark, spark.createDataFrame([('{"user_id": "u"}',)], "line string"), ws.users)
    known = spark.createDataFrame([("reviews_known.json", "2021-01-01T00:00:00Z", 1)], LEDGER_SCHEMA)
    stopped = set()

    def on_step(step, run_id):
        if step in stops and run_id > 1 and (step, run_id) not in stopped:
            stopped.add((step, run_id))
            raise Stopped

    reports = {}
    job = jobs.folder_job(spark, ws, str(landing), known, on_step)
    for run_id, clock in CLOCKS.items():
        for name, text in DELIVERIES[run_id].items():
            (landing / name).write_bytes(text.encode())
        while run_id not in reports:
            try:
                reports |= jobs.run_invocations(job, {run_id: clock})
            except Stopped:
                job = jobs.folder_job(spark, ws, str(landing), known, on_step)
    assert len(stopped) == 2 * len(stops)
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(ws.path("ingest", "ledger")).collect()
    return {
        "ledger": sorted(map(tuple, rows)),
        "monthly": sorted(map(tuple, job.versions.read().collect()), key=repr),
        "lake": sorted(r["review_id"] for r in read_lake(spark, ws.lake).collect()),
        "left": sorted(p.name for p in landing.iterdir() if not p.name.startswith(".")),
        "reports": {r: report.count() for r, report in reports.items()},
    }


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    return run_all(spark, tmp_path_factory.mktemp("plain"))


def test_files_are_taken_once_and_rejected_ones_stay(plain):
    assert plain["ledger"] == [
        ("reviews_a [1].json", "2022-01-01T06:00:00Z", 2),
        ("reviews_bad.json", "2022-01-03T06:00:00Z", 2),
        ("reviews_empty.jsonl", "2022-01-02T06:00:00Z", 0),
        ("reviews_known.json", "2021-01-01T00:00:00Z", 1),
    ]
    assert plain["lake"] == ["r0", "r1", "r2", "r3", "r4"]
    assert plain["left"] == ["notes.json", "reviews_a [1].json", "reviews_known.json"]
    assert plain["reports"] == {1: 15, 2: 15, 3: 15}
    assert [(r[6], r[7]) for r in plain["monthly"]] == [(dt.datetime(2021, 12, 1), 4)]


def test_stops_at_every_step_change_nothing(spark, tmp_path, plain):
    assert run_all(spark, tmp_path, STEPS) == plain


def test_profile_of_exports_in_files(spark, tmp_path):
    for entity, texts in {
        "review": [review(1, text="x y") + "\n" + review(1, text="é") + "\n\n", review(2, stars="n/a", text="É" * 100)],
        "business": ['{"business_id": "b", "stars": -0.0}\n{"business_id": "B", "stars": "0"}'],
        "user": [""],
    }.items():
        (tmp_path / entity).mkdir()
        for i, text in enumerate(texts):
            (tmp_path / entity / f"{i}.json").write_text(text)
    found = stage_export_files(spark, str(tmp_path), Workspace.create(spark, "profile"))
    rows = {(r["entity"], r["column"]): (r["rows"], r["filled"], r["distinct_values"]) for r in found.collect()}
    assert len(rows) == 29
    assert rows["review", "text"] == (3, 3, 3)
    assert rows["review", "review_id"] == (3, 3, 2)
    assert rows["review", "stars"] == (3, 2, 1)
    assert rows["business", "stars"] == (2, 2, 1)
    assert rows["business", "business_id"] == (2, 2, 2)
    assert rows["user", "name"] == (0, 0, 0)
