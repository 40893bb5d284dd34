"""The detail stage's store, queue and text rules against direct versions on the given tables."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirescope.operators import details as D
from hirescope.operators import listings as L
from hirescope.operators.book import REPORTS, report_book
from hirescope.operators.cleaning import build_jobs
from hirescope.operators.descriptions import clean_description
from hirescope.operators.intake import PageStore
from hirescope.plans import scrape
from hirescope.session import table
from row_checks import assert_same_rows
from test_crawl_brute_force import FOLDERS, brute_listings, pages

LOG = ["intake_date", "fetches", "pages", "new_postings", "refreshed_postings", "outdated_pages", "known_postings"]


def plain_log(rows: pd.DataFrame) -> list[tuple]:
    known, log = {}, []
    for day, stored in rows.groupby(rows.stored_at.dt.date):
        before, good = dict(known), stored[stored.html.notna()]
        for r in good.itertuples():
            known[r.job_url] = max(known.get(r.job_url, (r.fetched_at, r.fetch_id)), (r.fetched_at, r.fetch_id))
        log.append((day, len(stored), len(good), len(known) - len(before), sum(known[u] != v for u, v in before.items()),
                    sum((r.fetched_at, r.fetch_id) < before[r.job_url] for r in good.itertuples() if r.job_url in before), len(known)))
    return log


@pytest.mark.parametrize("name", FOLDERS)
def test_intake_by_parts_equals_a_plain_log(spark, data_root, tmp_path, name):
    details = table(spark, os.path.join(data_root, name), "detail_pages")
    rows = pq.read_table(os.path.join(data_root, name, "detail_pages.parquet")).to_pandas()
    store, want = PageStore(spark, str(tmp_path)), plain_log(rows)
    first = want[len(want) // 2][0]
    assert store.take_in(details.filter(F.to_date("stored_at") <= first)) == len(want) // 2 + 1
    (tmp_path / "fields" / "stopped").mkdir()  # what an intake that was stopped leaves behind
    assert store.take_in(details, days_at_once=40) == len(want) - len(want) // 2 - 1
    assert store.take_in(details) == 0
    assert_same_rows([tuple(r) for r in store.log().select(*LOG).collect()], want)
    newest = rows[rows.html.notna()].sort_values(["fetched_at", "fetch_id"]).groupby("job_url").tail(1)
    current = store.current(details)
    assert {(r.job_url, r.fetch_id) for r in current.collect()} == set(zip(newest.job_url, newest.fetch_id))


@pytest.mark.parametrize("name", FOLDERS)
def test_refetch_queue_reads_back_as_a_plain_queue(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    listed, fetched = pages(folder), pq.read_table(os.path.join(folder, "detail_pages.parquet")).to_pandas()
    run_at = listed.groupby("run_id").fetched_at.max()
    want = []
    for url, cards in brute_listings(listed).groupby("job_url"):
        tries = fetched[fetched.job_url == url].sort_values(["fetched_at", "fetch_id"])
        if tries.html.notna().any():
            continue
        card = max(cards.itertuples(), key=lambda c: (run_at[c.run_id], c.run_id))
        last = None if tries.empty or pd.isna(tries.status.iloc[-1]) else int(tries.status.iloc[-1])
        want.append((url, card.job_title, card.company, card.location, card.experience, card.posted_time, card.city, card.page_no,
                     len(cards), len(tries), last))
    got = scrape.refetch_queue(spark, folder, str(tmp_path / "queue"))
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_report_book_holds_the_figures_of_each_report(spark, data_root):
    jobs = build_jobs(table(spark, f"{data_root}/sf0.01", "posting_records")).checkpoint()
    book = {(r.report, r.item, r.measure): r.value for r in report_book(jobs).collect()}
    want = {}
    for name, (build, key) in REPORTS.items():
        for row in build(jobs).collect():
            for column, value in row.asDict().items():
                if column != key and not isinstance(value, (str, list)):
                    want[name, str(row[key]) if key else "", column] = None if value is None else float(value)
    assert book == want and len({report for report, *_ in book}) == 25


def test_only_line_feeds_end_a_description_line(spark):
    text = "The first part of a sentence that goes on\u0085 short \u0085and ends after a good many more words, " + "so that it is long enough. " * 4
    row = spark.createDataFrame([(text,)], "text string").select(clean_description(F.col("text")).alias("t")).first()
    assert "short" in row.t
