"""Landing ingest: the run-at-a-time job against the one-pass plan, stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlake.plans import ingest
from revlake.plans.ingest import LandingIngest
from revlake.plans.pipeline import ReviewPipeline
from revlake.session import Workspace
from revlake.sources.lake import read_lake

LISTING = "file_name string, run_id bigint"
LINES = "file_name string, run_id bigint, line_no bigint, line string"
LEDGER = "filename string, processed_at_utc string, record_count bigint"


def _ok(rid, date="2021-12-30 10:00:00"):
    return f'{{"review_id": "{rid}", "business_id": "b", "user_id": "u", "stars": 4, "date": "{date}"}}'


@pytest.fixture()
def landing(spark):
    # Made-up deliveries covering every rule of the landing folder.
    listing = [
        ("reviews_a.json", 1),          # ingested at run 1
        ("reviews_a.json", 3),          # same name again: skipped
        ("reviews_bad.json", 2),        # malformed: rejected, stays
        ("reviews_bad.json", 4),        # replaced by a good copy: ingested at run 4
        ("other.json", 2),              # not matching: ignored
        ("reviews_known.json", 2),      # in the starting manifest: skipped
        ("reviews_empty.json", 5),      # zero-byte: recorded with count 0
    ]
    lines = [
        ("reviews_a.json", 1, 1, _ok("r1")),
        ("reviews_a.json", 1, 2, "  "),
        ("reviews_a.json", 1, 3, _ok("r2")),
        ("reviews_a.json", 3, 1, _ok("r9")),
        ("reviews_bad.json", 2, 1, _ok("r3")),
        ("reviews_bad.json", 2, 2, '{"review_id": "r4", "te'),
        ("reviews_bad.json", 4, 1, _ok("r3")),
        ("other.json", 2, 1, _ok("r5")),
        ("reviews_known.json", 2, 1, _ok("r6")),
    ]
    manifest = [("reviews_known.json", "2021-05-24T06:25:33Z", 3)]
    return (
        spark.createDataFrame(listing, LISTING),
        spark.createDataFrame(lines, LINES),
        spark.createDataFrame(manifest, LEDGER),
    )


def _ledger_rows(df):
    return sorted((r["filename"], r["record_count"]) for r in df.collect())


EXPECTED_LEDGER = [
    ("reviews_a.json", 2),
    ("reviews_bad.json", 1),
    ("reviews_empty.json", 0),
    ("reviews_known.json", 3),
]


def test_plan_outcomes(spark, landing):
    listing, lines, manifest = landing
    outcomes = ingest.delivery_outcomes(listing, lines, manifest, runs=6)
    status = {(r["file_name"], r["run_id"]): r["status"] for r in outcomes.collect()}
    assert status == {
        ("reviews_a.json", 1): "ingested",
        ("reviews_a.json", 3): "skipped",
        ("reviews_bad.json", 2): "rejected",
        ("reviews_bad.json", 4): "ingested",
        ("other.json", 2): "ignored",
        ("reviews_known.json", 2): "skipped",
        ("reviews_empty.json", 5): "ingested",
    }
    pending = sorted(tuple(r) for r in ingest.pending_files(outcomes).collect())
    assert pending == [
        (1, "reviews_a.json"), (2, "reviews_bad.json"), (3, "reviews_bad.json"),
        (4, "reviews_bad.json"), (5, "reviews_empty.json"),
    ]
    audit = {r["run_id"]: tuple(r)[1:] for r in ingest.run_audit(spark, outcomes, 6).collect()}
    assert audit[2] == (3, 2, 1, 1, 0, 0)  # other, known, bad
    assert audit[3] == (4, 3, 2, 1, 0, 0)
    assert audit[4] == (4, 3, 2, 0, 1, 1)
    assert audit[6] == (3, 2, 2, 0, 0, 0)


def test_runner_matches_plan_and_reruns_are_noops(spark, landing):
    listing, lines, manifest = landing
    ws = Workspace.create(spark, "t_ingest")
    job = LandingIngest(spark, listing, lines, ws.path("ingest"), ws.lake, initial_ledger=manifest)
    reports = job.run_all(6, ReviewPipeline(spark, "unused").first_clock, ReviewPipeline(spark, "unused").step)
    assert [r.files_rejected for r in reports] == [0, 1, 1, 0, 0, 0]
    assert _ledger_rows(job.ledger()) == EXPECTED_LEDGER
    lake = sorted(r["review_id"] for r in read_lake(spark, ws.lake).collect())
    assert lake == ["r1", "r2", "r3"]
    planned = ingest.planned_rows(ingest.delivery_outcomes(listing, lines, manifest, 6), lines)
    assert sorted(r["review_id"] for r in planned.collect()) == lake
    again = job.run(6, ReviewPipeline(spark, "unused").clock(6))
    assert again.files_ingested == 0 and _ledger_rows(job.ledger()) == EXPECTED_LEDGER
    stored = sorted(map(tuple, job.rejections().collect()))
    planned = sorted(map(tuple, ingest.rejections(ingest.delivery_outcomes(listing, lines, manifest, 6)).collect()))
    assert stored == planned == [(2, "reviews_bad.json", 2, 1), (3, "reviews_bad.json", 2, 1)]
    assert job.archive_index().count() == 3


def test_a_rejected_file_is_parsed_once(spark, landing, monkeypatch):
    listing, lines, manifest = landing
    ws = Workspace.create(spark, "t_rejected_once")
    job = LandingIngest(spark, listing, lines, ws.path("ingest"), ws.lake, initial_ledger=manifest)
    parsed, stats = [], ingest.line_stats
    monkeypatch.setattr(ingest, "line_stats", lambda rows: parsed.append(1) or stats(rows))
    reports = [job.run(r, ReviewPipeline(spark, "unused").clock(r)) for r in (2, 3)]
    assert [r.files_rejected for r in reports] == [1, 1] and len(parsed) == 1
    assert sorted(r["run_id"] for r in job.rejections().collect()) == [2, 3]


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("step", ["rows_written", "archived", "recorded"])
def test_restart_after_a_stop(spark, landing, step):
    listing, lines, manifest = landing
    ws = Workspace.create(spark, f"t_resume_{step}")
    pipe = ReviewPipeline(spark, "unused")
    state = {"stopped": False}

    def hook(name, run_id):
        if name == step and run_id == 4 and not state["stopped"]:
            state["stopped"] = True
            raise Stop(name)

    first = LandingIngest(spark, listing, lines, ws.path("ingest"), ws.lake, initial_ledger=manifest, on_step=hook)
    with pytest.raises(Stop):
        first.run_all(6, pipe.first_clock, pipe.step)
    second = LandingIngest(spark, listing, lines, ws.path("ingest"), ws.lake, initial_ledger=manifest)
    second.run_all(6, pipe.first_clock, pipe.step)
    assert _ledger_rows(second.ledger()) == EXPECTED_LEDGER
    ids = [r["review_id"] for r in read_lake(spark, ws.lake).collect()]
    assert sorted(set(ids)) == ["r1", "r2", "r3"]
    assert ids.count("r3") == (2 if step == "rows_written" else 1)


def test_runner_equals_plan_on_exports(spark, sf001):
    pipe = ReviewPipeline(spark, sf001)
    ws = Workspace.create(spark, "t_ingest_exports")
    job = LandingIngest(
        spark,
        pipe.exports.landing_files(),
        pipe.exports.delivered_review_lines(),
        ws.path("ingest"),
        ws.lake,
        initial_ledger=pipe.exports.processed_files(),
    )
    job.run_all(pipe.runs, pipe.first_clock, pipe.step)
    planned = ingest.planned_ledger(pipe.outcomes(), pipe.exports.processed_files(), pipe.clock_col)
    assert sorted(map(tuple, job.ledger().collect())) == sorted(map(tuple, planned.collect()))
    appended = sorted(map(tuple, read_lake(spark, ws.lake).collect()), key=str)
    expected = sorted(map(tuple, pipe.ingested_rows().collect()), key=str)
    assert appended == expected


def test_stream_dedupe_equals_batch(spark, sf001):
    from revlake import entrypoints as ep

    streamed = sorted(map(tuple, ep.stream_dedupe_latest(spark, sf001).collect()), key=str)
    batch = sorted(map(tuple, ep.reviews_deduped(spark, sf001).collect()), key=str)
    assert streamed == batch


def test_late_reviews_are_before_their_cutoff(spark, sf001):
    from revlake import entrypoints as ep

    rows = ep.late_reviews_outside_window(spark, sf001)
    assert rows.where(F.col("review_ts") >= F.col("cutoff")).count() == 0
