"""Crawl jobs against a direct pandas implementation of the same rules, on the given tables."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from hirescope.functions import html
from hirescope.operators import details as D
from hirescope.operators import listings as L
from hirescope.session import table
from row_checks import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def pages(folder):
    return pq.read_table(os.path.join(folder, "listing_pages.parquet")).to_pandas()


def brute_listings(p: pd.DataFrame) -> pd.DataFrame:
    latest = p.sort_values(["fetched_at", "page_id"]).groupby(["run_id", "city_rank", "page_no"]).tail(1)
    rows = []
    for (run, rank), city_pages in latest.groupby(["run_id", "city_rank"]):
        city_pages = city_pages.sort_values("page_no")
        for r in city_pages.itertuples():
            if r.html is None:
                continue
            cards = html.listing_cards(r.html, r.url)
            if not cards:
                break
            for pos, c in enumerate(cards):
                if c["job_url"]:
                    rows.append((run, c["job_url"], c["job_title"], c["company"], c["location"], c["experience"],
                                 c["posted_time"], r.city, rank, r.page_no, pos))
    df = pd.DataFrame(rows, columns=list(L.LISTING_COLUMNS))
    return df.sort_values(["city_rank", "page_no", "card_pos"]).groupby(["run_id", "job_url"]).head(1)


@pytest.mark.parametrize("name", FOLDERS)
def test_listings_match_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    want = brute_listings(pages(folder))
    got = L.listings(table(spark, folder, "listing_pages")).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want.itertuples(index=False)])


@pytest.mark.parametrize("name", FOLDERS)
def test_crawl_yield_matches_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    p = pages(folder)
    latest = p.sort_values(["fetched_at", "page_id"]).groupby(["run_id", "city_rank", "page_no"]).tail(1)
    want = []
    for (run, rank), g in p.groupby(["run_id", "city_rank"]):
        lg = latest[(latest.run_id == run) & (latest.city_rank == rank)]
        cards = [c for h, u in zip(lg.html, lg.url) if h is not None for c in html.listing_cards(h, u)]
        want.append((run, rank, g.city.iloc[0], len(g), g.page_no.nunique(), int(lg.html.isna().sum()),
                     int(g.page_no.max()), len(cards), len({c["job_url"] for c in cards if c["job_url"]})))
    got = L.crawl_yield_by_city(table(spark, folder, "listing_pages")).collect()
    assert_same_rows([tuple(r) for r in got], want)


@pytest.mark.parametrize("name", FOLDERS)
def test_frontier_remaining_matches_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    p = pages(folder)
    specs = pq.read_table(os.path.join(folder, "search_specs.parquet")).to_pandas()
    frontier = {(r.spec_id, rank, page): (city, url) for r in
                L.crawl_frontier(table(spark, folder, "search_specs")).collect()
                for rank, page, city, url in [(r.city_rank, r.page_no, r.city, r.url)]}
    want = []
    for run, spec in p[["run_id", "spec_id"]].drop_duplicates().itertuples(index=False):
        fetched = p[(p.run_id == run) & p.html.notna()]
        done = {(r.city_rank, r.page_no) for r in fetched.itertuples()}
        finish = {}
        for r in fetched.itertuples():
            if html.count_cards(r.html) == 0:
                finish[r.city_rank] = min(finish.get(r.city_rank, r.page_no), r.page_no)
        max_pages = int(specs[specs.spec_id == spec].max_pages.iloc[0])
        ncities = len(specs[specs.spec_id == spec].cities.iloc[0])
        for rank in range(ncities):
            for page in range(1, max_pages + 1):
                if (rank, page) not in done and page < finish.get(rank, max_pages + 1):
                    city, url = frontier[(spec, rank, page)]
                    want.append((run, spec, rank, page, city, url))
    got = L.frontier_remaining(table(spark, folder, "listing_pages"), table(spark, folder, "search_specs")).collect()
    assert_same_rows([tuple(r) for r in got], want)


@pytest.mark.parametrize("name", FOLDERS)
def test_failed_detail_pages_match_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    run_urls = brute_listings(pages(folder))[["run_id", "job_url"]]
    d = pq.read_table(os.path.join(folder, "detail_pages.parquet")).to_pandas()
    want = []
    for run, url in run_urls.itertuples(index=False):
        rows = d[(d.run_id == run) & (d.job_url == url)].sort_values(["fetched_at", "fetch_id"])
        if rows.html.notna().any():
            continue
        last = None if rows.empty or pd.isna(rows.status.iloc[-1]) else int(rows.status.iloc[-1])
        want.append((run, url, len(rows), last, "missing" if rows.empty else "fetch_failed"))
    got = D.failed_detail_pages(L.listings(table(spark, folder, "listing_pages")),
                                table(spark, folder, "detail_pages")).collect()
    assert_same_rows([tuple(r) for r in got], want)


@pytest.mark.parametrize("name", FOLDERS)
def test_cross_city_duplicates_match_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    p = pages(folder)
    latest = p.sort_values(["fetched_at", "page_id"]).groupby(["run_id", "city_rank", "page_no"]).tail(1)
    cards = []
    for (run, rank), city_pages in latest.groupby(["run_id", "city_rank"]):
        for r in city_pages.sort_values("page_no").itertuples():
            if r.html is None:
                continue
            found = html.listing_cards(r.html, r.url)
            if not found:
                break
            cards += [(run, c["job_url"], rank, r.page_no, pos, r.city) for pos, c in enumerate(found) if c["job_url"]]
    df = pd.DataFrame(cards, columns=["run_id", "job_url", "city_rank", "page_no", "card_pos", "city"])
    want = []
    for (run, url), g in df.groupby(["run_id", "job_url"]):
        if g.city_rank.nunique() >= 2:
            first = g.sort_values(["city_rank", "page_no", "card_pos"]).iloc[0]
            want.append((run, url, g.city_rank.nunique(), len(g), first.city))
    got = L.cross_city_duplicates(table(spark, folder, "listing_pages")).collect()
    assert_same_rows([tuple(r) for r in got], want)
