"""Streaming jobs fed in several micro-batches, with a restart, against the batch rules."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from biblioflow.operators.classify import with_venue_area
from biblioflow.plans import feed, reports
from biblioflow.sources import changes, schemas
from biblioflow.sources.readers import Bibliography
from biblioflow.sources.streams import committed_versions, read_stream
from biblioflow.streaming import corrections, paper_counts
from conftest import normalise


def write_arrivals(src: str, n_parts: int, parts=None, folder: str | None = None) -> str:
    """Copy a table into ``n_parts`` files in stored (arrival) order, oldest first.

    Only the parts listed in ``parts`` are written (all by default), so a
    test can let the rest arrive later into the same ``folder``.
    """
    table = pq.read_table(src)
    folder = folder or tempfile.mkdtemp(prefix="bf-arrivals-")
    step = -(-table.num_rows // n_parts)
    for k in parts if parts is not None else range(n_parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        os.utime(path, (1_000_000 + k * 10, 1_000_000 + k * 10))
    return folder


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Bibliography(spark, small_dir)


def run(query):
    query.awaitTermination()


def test_latest_areas_over_many_batches_with_restart(spark, tables):
    folder = write_arrivals(tables.path("area_updates"), 6, parts=range(3))
    work = tempfile.mkdtemp(prefix="bf-latest-")
    def stream():
        return read_stream(spark, folder, schemas.AREA_UPDATES, max_files_per_trigger=1)

    run(corrections.store_corrections(stream(), f"{work}/table", f"{work}/cp"))
    write_arrivals(tables.path("area_updates"), 6, parts=range(3, 6), folder=folder)
    run(corrections.store_corrections(stream(), f"{work}/table", f"{work}/cp"))
    got = corrections.read_latest_areas(spark, f"{work}/table")
    expected = feed.winning_corrections(tables.area_updates)
    assert normalise(got.collect()) == normalise(expected.collect())


def test_restart_after_a_kill_and_with_a_strange_checkpoint(spark, tables):
    folder = write_arrivals(tables.path("area_updates"), 3)
    work = tempfile.mkdtemp(prefix="bf-killed-")

    def start(checkpoint):
        stream = read_stream(spark, folder, schemas.AREA_UPDATES, max_files_per_trigger=1)
        run(corrections.store_corrections(stream, f"{work}/table", checkpoint))

    start(f"{work}/cp")
    # As if stopped after the last snapshot was stored, before the checkpoint said so.
    for name in ("2", ".2.crc"):
        os.remove(f"{work}/cp/commits/{name}")
    start(f"{work}/cp")
    expected = normalise(feed.winning_corrections(tables.area_updates).collect())
    assert normalise(corrections.read_latest_areas(spark, f"{work}/table").collect()) == expected
    with pytest.raises(Exception, match="another checkpoint"):
        start(f"{work}/other")
    assert normalise(corrections.read_latest_areas(spark, f"{work}/table").collect()) == expected


def test_dedupe_across_batches_writes_each_event_once(spark, tables):
    folder = write_arrivals(tables.path("area_updates"), 5)
    work = tempfile.mkdtemp(prefix="bf-dedupe-")
    stream = read_stream(spark, folder, schemas.AREA_UPDATES, max_files_per_trigger=2)
    run(corrections.dedupe_updates(stream, f"{work}/table", f"{work}/cp"))
    got = spark.read.parquet(f"{work}/table")
    assert got.count() == tables.area_updates.select("update_id").distinct().count()
    assert normalise(got.collect()) == normalise(tables.area_updates.distinct().collect())


def test_updates_per_hour_counts_late_rows_in_their_own_window(spark, tables):
    folder = write_arrivals(tables.path("area_updates"), 4)
    work = tempfile.mkdtemp(prefix="bf-hourly-")
    stream = read_stream(spark, folder, schemas.AREA_UPDATES, max_files_per_trigger=1)
    run(corrections.store_corrections(stream, f"{work}/table", f"{work}/cp"))
    got = corrections.read_updates_per_hour(spark, f"{work}/table")
    from pyspark.sql import functions as F

    events = tables.area_updates.dropDuplicates(["update_id"])
    expected = events.groupBy(F.window("updated_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_updates"), F.countDistinct("_id").alias("n_papers")
    )
    assert normalise(got.collect()) == normalise(expected.collect())


def test_apply_updates_stream_equals_batch_merge(spark, tables):
    folder = write_arrivals(tables.path("area_updates"), 4)
    work = tempfile.mkdtemp(prefix="bf-apply-")
    labelled = with_venue_area(tables.inproceedings, tables.venue_areas)
    stream = read_stream(spark, folder, schemas.AREA_UPDATES, max_files_per_trigger=1)
    run(corrections.apply_updates(stream, labelled, f"{work}/table", f"{work}/cp"))
    got = corrections.read_applied(spark, f"{work}/table", labelled.schema)
    expected = feed.apply_area_updates(tables.inproceedings, tables.venue_areas, tables.area_updates)
    assert got.count() == tables.inproceedings.count()
    assert normalise(got.collect()) == normalise(expected.collect())


def test_papers_per_area_stream_equals_batch_counts(spark, tables):
    folder = write_arrivals(tables.path("inproceedings"), 3)
    work = tempfile.mkdtemp(prefix="bf-area-")
    stream = read_stream(spark, folder, schemas.INPROCEEDINGS, max_files_per_trigger=1)
    run(paper_counts.papers_per_area(stream, tables.venue_areas, f"{work}/table", f"{work}/cp"))
    got = paper_counts.read_papers_per_area(spark, f"{work}/table")
    expected = reports.papers_per_area(tables.inproceedings, tables.venue_areas)
    assert normalise(got.collect()) == normalise(expected.collect())


def test_dedupe_restart_writes_no_row_twice(spark, tables):
    folder = write_arrivals(tables.path("area_updates"), 4, parts=range(2))
    work = tempfile.mkdtemp(prefix="bf-dedupe-restart-")

    def stream():
        return read_stream(spark, folder, schemas.AREA_UPDATES, max_files_per_trigger=1)

    run(corrections.dedupe_updates(stream(), f"{work}/table", f"{work}/cp"))
    run(corrections.dedupe_updates(stream(), f"{work}/table", f"{work}/cp"))
    write_arrivals(tables.path("area_updates"), 4, parts=range(2, 4), folder=folder)
    run(corrections.dedupe_updates(stream(), f"{work}/table", f"{work}/cp"))
    got = spark.read.parquet(f"{work}/table")
    assert got.count() == got.select("update_id").distinct().count()
    assert normalise(got.collect()) == normalise(tables.area_updates.distinct().collect())


def test_hourly_counts_survive_a_restart(spark, tables):
    folder = write_arrivals(tables.path("area_updates"), 4, parts=range(1))
    work = tempfile.mkdtemp(prefix="bf-hourly-restart-")

    def stream():
        return read_stream(spark, folder, schemas.AREA_UPDATES, max_files_per_trigger=1)

    run(corrections.store_corrections(stream(), f"{work}/table", f"{work}/cp"))
    write_arrivals(tables.path("area_updates"), 4, parts=range(1, 4), folder=folder)
    run(corrections.store_corrections(stream(), f"{work}/table", f"{work}/cp"))
    got = corrections.read_updates_per_hour(spark, f"{work}/table")
    from pyspark.sql import functions as F

    events = tables.area_updates.dropDuplicates(["update_id"])
    expected = events.groupBy(F.window("updated_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_updates"), F.countDistinct("_id").alias("n_papers")
    )
    assert normalise(got.collect()) == normalise(expected.collect())


def test_a_batch_writes_its_own_corrections_only_and_merging_changes_nothing(spark, tables, monkeypatch):
    monkeypatch.setattr(changes, "MERGE_AFTER", 3)
    folder = write_arrivals(tables.path("area_updates"), 8)
    work = tempfile.mkdtemp(prefix="bf-history-")
    labelled = with_venue_area(tables.inproceedings.select("_id", "booktitle"), tables.venue_areas).drop("booktitle")
    stream = read_stream(spark, folder, schemas.AREA_UPDATES, max_files_per_trigger=1)
    run(corrections.apply_updates(stream, labelled, f"{work}/table", f"{work}/cp"))
    log = f"{work}/table/corrections"
    sizes = [spark.read.parquet(path).count() for _, path in changes.committed_batches(spark, log)]
    assert len(sizes) == 8 and sum(sizes) == tables.area_updates.count()
    assert len(committed_versions(spark, f"{work}/table/papers")) == 1
    assert [number for number, _ in committed_versions(spark, f"{log}/merged")] == [2, 5]

    expected = normalise(feed.area_history(labelled, tables.area_updates).collect())
    history = lambda: normalise(corrections.read_area_history(spark, f"{work}/table", labelled.schema).collect())
    assert history() == expected
    again = spark.read.parquet(changes.committed_batches(spark, log)[3][1])
    assert not changes.append_changes(again, log, 3)
    assert changes.append_changes(again, log, 8)  # redelivered with later events
    assert history() == expected
    assert changes.merge_changes(spark, log, schemas.AREA_UPDATES, feed.distinct_events, always=True)
    assert history() == expected
    assert corrections.read_corrections(spark, log).count() == tables.area_updates.select("update_id").distinct().count()
    current = feed.apply_area_updates(tables.inproceedings, tables.venue_areas, tables.area_updates).select("_id", "area")
    last = feed.area_history(labelled, tables.area_updates).where("valid_to IS NULL").select("_id", "area")
    assert normalise(last.collect()) == normalise(current.collect())


def test_area_history_by_hand(spark):
    papers = spark.createDataFrame([("p", "Theory"), ("q", None), ("r", "Systems")], "_id string, area string")
    at = lambda day: datetime(2026, 1, day)
    rows = [
        (4, "p", "Database", at(3)), (2, "p", None, at(2)), (3, "p", None, at(2)), (1, "p", "Theory", at(1)), (5, "p", "Graphics", at(3)),
        (5, "p", "Graphics", at(3)), (6, "q", None, at(9)), (7, "nobody", "Theory", at(1)),
    ]
    got = feed.area_history(papers, spark.createDataFrame(rows, schemas.AREA_UPDATES)).collect()
    assert normalise(got) == normalise([
        ("p", "Theory", None, at(2)), ("p", None, at(2), at(3)), ("p", "Graphics", at(3), None), ("q", None, None, None), ("r", "Systems", None, None),
    ])
