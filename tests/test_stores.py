"""Tables that keep state: partial runs, loads that are still read, and a run whose listings vanish."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators.listings import crawl_frontier
from hirescope.operators.cleaning import build_jobs
from hirescope.operators.runs import RunStore
from hirescope.session import table
from hirescope.sources.warehouse import load_table, remove_old_loads
from hirescope.streaming.listings import listings_live


def test_parts_of_a_run_in_any_order(spark, data_root, tmp_path):
    records = table(spark, f"{data_root}/sf0.001", "posting_records")
    half = records.filter(F.crc32("job_url") % 2 == 0)
    expected = sorted(map(str, build_jobs(records).collect()))
    store = RunStore(spark, str(tmp_path))
    store.merge(half)
    store.merge(records)
    assert sorted(map(str, store.jobs().collect())) == expected
    store.merge(half)
    store.compact()
    assert sorted(map(str, store.jobs().collect())) == expected


def test_earlier_loads_stay_readable(spark):
    first = load_table(spark.range(3), "kept_loads")
    for n in (4, 5, 6):
        last = load_table(spark.range(n), "kept_loads")
    assert first.count() == 3
    remove_old_loads(spark, "kept_loads", 0)
    assert last.count() == spark.table("kept_loads").count() == 6


def test_a_later_empty_first_page_removes_the_listings(spark, tmp_path):
    # Made-up pages: page 2 with one job comes first, then the city's page 1 without any.
    card = '<div class="cust-job-tuple"><a class="title" href="https://jobs.example/job-listings-1">Analyst</a></div>'
    for page_id, page_no, html in ((1, 2, card), (2, 1, "<html></html>")):
        known = {"page_id": page_id, "run_id": 1, "spec_id": 1, "city": "Pune", "city_rank": 0, "page_no": page_no,
                 "url": "https://jobs.example/", "fetched_at": dt.datetime(2026, 1, page_id + 1), "html": html}
        schema = schemas.SOURCES["listing_pages"]
        page = spark.createDataFrame([tuple(known[f.name] for f in schema.fields)], schema).toArrow()
        pq.write_table(page, tmp_path / f"listing_pages-{page_id}.parquet")
        assert listings_live(spark, str(tmp_path)).count() == (1 if page_id == 1 else 0)


def test_no_pages_allowed_means_no_pages(spark):
    specs = spark.createDataFrame([(1, "analyst", "https://jobs.example", 0, ["pune"]), (2, "analyst", "https://jobs.example", 2, ["pune"])],
                                  "spec_id long, role string, base_url string, max_pages int, cities array<string>")
    assert [(r.spec_id, r.page_no) for r in crawl_frontier(specs).orderBy("page_no").collect()] == [(2, 1), (2, 2)]
