"""The stream over a landing folder of real files: empty and old files, repeats of a name, and restarts."""

from __future__ import annotations

import datetime as dt
import os

from revlake.streaming.freshness import read_freshness, start_file_freshness


def test_each_new_file_is_reported_once(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    old = dt.datetime(2020, 5, 1, 1, 2, 3, tzinfo=dt.timezone.utc).timestamp()
    processed = spark.createDataFrame([("reviews_known.json",)], "filename string")

    def put(name: str, text: str) -> None:
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (old + 0.5, old + 0.5))
        (tmp_path / name).replace(folder / name)

    def run(run_id: int) -> dict:
        clock = dt.datetime(2022, 1, 1, 6) + dt.timedelta(days=run_id)
        paths = [str(tmp_path / p) for p in ("landing", "report", "progress")]
        start_file_freshness(spark, *paths, run_id, clock, processed)
        found = read_freshness(spark, paths[1]).collect()
        assert len({r["file_name"] for r in found}) == len(found)
        return {r["file_name"]: (r["run_id"], r["records"], r["newest_ts"], r["delay_hours"]) for r in found}

    # Made-up lines; one is cut off.
    put("reviews_empty.json", "")
    assert run(1) == {"reviews_empty.json": (1, 0, None, None)}
    put("reviews_a+b.json", '{"date": "2022-01-02 05:30:00"}\n\n{"date": "2021-12-01"}\n{"date": "2023-0')
    put("reviews_known.json", '{"date": "2022-01-02"}\n')
    put("other.json", '{"date": "2022-01-02"}\n')
    second = run(2)
    assert second["reviews_a+b.json"] == (2, 3, dt.datetime(2022, 1, 2, 5, 30), 24.5)
    assert len(second) == 2
    put("reviews_empty.json", '{"date": "2022-01-03"}\n')
    assert run(3) == second == run(4)
    times = {r["modified_at"] for r in read_freshness(spark, str(tmp_path / "report")).collect()}
    assert {t.timestamp() for t in times} == {old}
