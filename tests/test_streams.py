"""Streaming jobs equal their batch counterparts, also when data arrives late and after a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hirescope.operators import listings as L
from hirescope.operators import reports
from hirescope.operators.cleaning import build_jobs
from hirescope.session import table
from hirescope.streaming import fetches, jobs, listings
from hirescope.streaming.changelog import ChangeLog
from row_checks import assert_same_rows


def split_source(src_dir: str, name: str, parts: int, order: str, reverse_last: bool = True) -> tuple[str, list]:
    """Copies table `name` into `parts` files sorted by `order`; the last file holds the earliest rows,
    so they arrive late."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse_last:
        chunks = chunks[1:] + chunks[:1]
    return tempfile.mkdtemp(prefix=f"stream-{name}-"), chunks


def write_part(folder: str, name: str, i: int, chunk) -> None:
    pq.write_table(chunk, os.path.join(folder, f"{name}_{i:03d}.parquet"))


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_jobs_upsert_stream_with_restart(spark, sf):
    folder, chunks = split_source(sf, "posting_records", 4, "scraped_at")
    for i, c in enumerate(chunks[:2]):
        write_part(folder, "posting_records", i, c)
    jobs.jobs_upsert_stream(spark, folder, max_files_per_trigger=1)
    for i, c in enumerate(chunks[2:], start=2):
        write_part(folder, "posting_records", i, c)
    write_part(folder, "posting_records", 9, chunks[0])  # a whole file of repeated records
    got = jobs.jobs_upsert_stream(spark, folder, max_files_per_trigger=1)
    expected = build_jobs(table(spark, sf, "posting_records"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def as_folder(src_dir: str, name: str) -> str:
    """A source folder whose table `name` is itself a folder of files, as Spark writes tables."""
    folder, chunks = split_source(src_dir, name, 3, "run_id")
    os.mkdir(os.path.join(folder, f"{name}.parquet"))
    for i, chunk in enumerate(chunks):
        write_part(os.path.join(folder, f"{name}.parquet"), "part", i, chunk)
    return folder


def test_jobs_upsert_stream_reads_a_table_of_many_files(spark, sf):
    got = jobs.jobs_upsert_stream(spark, as_folder(sf, "posting_records"))
    expected = build_jobs(table(spark, sf, "posting_records"))
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_listings_stream_reads_a_table_of_many_files(spark, sf):
    got = listings.listings_live(spark, as_folder(sf, "listing_pages"))
    expected = L.listings(table(spark, sf, "listing_pages")).select(*got.columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_skill_demand_stream_matches_batch_after_a_restart(spark, sf, monkeypatch):
    monkeypatch.setattr(ChangeLog, "FOLD", 2)
    folder, chunks = split_source(sf, "posting_records", 4, "scraped_at")
    for i, c in enumerate(chunks):
        write_part(folder, "posting_records", i, c)
        if i == 1:
            jobs.skill_demand_live(spark, folder, max_files_per_trigger=1)
    got = [tuple(r) for r in jobs.skill_demand_live(spark, folder, max_files_per_trigger=1).collect()]
    want = [tuple(r) for r in reports.skill_demand_ranked(build_jobs(table(spark, sf, "posting_records"))).collect()]
    assert got == want


def test_change_log_reads_the_last_folded_table_and_later_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ChangeLog, "FOLD", 3)
    batches = [[(1, "a"), (2, "a")], [(1, "b")], [(3, "c")], [(2, "d")], []]
    log = ChangeLog(f"{tmp_path}/log", spark.createDataFrame([], "k int, v string").schema, ["k"])
    assert log.current(spark).count() == 0
    for number, rows in enumerate(batches):
        log.write(spark.createDataFrame(rows, log.schema), number)
    log.write(spark.createDataFrame([(3, "again")], log.schema), 2)  # a batch repeated after a stop
    shutil.rmtree(tmp_path / "log/batch=0")  # folded by now
    assert sorted(map(tuple, log.current(spark).collect())) == [(1, "b"), (2, "d"), (3, "again")]


def test_fetch_streams_match_batch(spark, sf):
    folder, chunks = split_source(sf, "detail_pages", 3, "stored_at")
    for i, c in enumerate(chunks):
        write_part(folder, "detail_pages", i, c)
    pdf = pq.read_table(os.path.join(sf, "detail_pages.parquet")).to_pandas()
    latest = fetches.latest_fetch_stream(spark, folder, max_files_per_trigger=1).collect()
    ok = pdf[pdf.html.notna()].sort_values(["fetched_at", "fetch_id"]).groupby(["run_id", "job_url"]).tail(1)
    assert len(latest) == len(ok)
    want = {(r.run_id, r.job_url): r.fetch_id for r in ok.itertuples()}
    assert {(r.run_id, r.job_url): r.fetch_id for r in latest} == want
    counts = pdf.groupby(["run_id", "job_url"]).size()
    assert all(counts[(r.run_id, r.job_url)] == r.fetches for r in latest)
    hourly = fetches.hourly_outcomes_stream(spark, folder, max_files_per_trigger=1).collect()
    assert sum(r.fetches for r in hourly) == len(pdf)


def test_listings_stream_matches_batch(spark, sf):
    folder, chunks = split_source(sf, "listing_pages", 3, "fetched_at")
    for i, c in enumerate(chunks):
        write_part(folder, "listing_pages", i, c)
    got = listings.listings_live(spark, folder, max_files_per_trigger=1)
    want = L.listings(table(spark, sf, "listing_pages"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
