"""The scheduled refresh writes every step's table, resumes without redoing finished steps and notices new data."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from hirescope.operators.cleaning import build_jobs
from hirescope.plans import refresh, scrape
from hirescope.session import table


def test_daily_refresh_resumes(spark, data_root):
    sf = f"{data_root}/sf0.01"
    first = {r.step: r.row_count for r in refresh.daily_refresh(spark, sf, run_key="test-run").collect()}
    assert first["jobs"] > 0 and first["listings"] > 0
    spark.sql("DROP TABLE report_book")  # a lost table is rebuilt on resume
    again = {r.step: r.row_count for r in refresh.daily_refresh(spark, sf, run_key="test-run").collect()}
    assert again == first
    assert spark.table("job_analytics").count() == first["jobs"]


def test_a_second_day_equals_a_full_rebuild(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("search_specs", "listing_pages", "posting_records", "detail_pages"):
        rows = pq.read_table(os.path.join(source, f"{name}.parquet"))
        arrived = {"posting_records": "scraped_at", "detail_pages": "stored_at"}.get(name)
        if arrived:
            rows = rows.filter(pc.less(rows[arrived].cast("timestamp[us]"), pa.scalar(dt.datetime(2026, 4, 1))))
        pq.write_table(rows, tmp_path / f"{name}.parquet")
    refresh.daily_refresh(spark, str(tmp_path))
    for name in ("posting_records", "detail_pages"):
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), tmp_path / f"{name}.parquet")
    spark.catalog.clearCache()
    refresh.daily_refresh(spark, str(tmp_path))
    scraped = scrape.pages_to_jobs(spark, source)
    assert sorted(map(str, spark.table("scraped_jobs").collect())) == sorted(map(str, scraped.collect()))
    records = build_jobs(table(spark, source, "posting_records"))
    assert records.select("job_url", "run_id").exceptAll(spark.table("jobs").select("job_url", "run_id")).count() == 0
