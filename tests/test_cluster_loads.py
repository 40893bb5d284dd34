"""Jobs that load catalog tables, on a cluster whose machines share the warehouse as a mounted folder."""

from __future__ import annotations

import pytest

from hirescope.plans import crawl, exports, refresh, scrape, streams, warehouse

JOBS = [
    exports.csv_exports_scan,
    refresh.daily_refresh,
    exports.csv_exports_to_jobs,
    scrape.failed_detail_pages,
    warehouse.jobs_build,
    scrape.detail_page_intake,
    streams.jobs_stream_upsert,
    warehouse.jobs_table_load,
    crawl.listings_extract,
    refresh.jobs_upsert_runs,
    streams.listings_stream,
    warehouse.report_book,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_loads_its_tables(spark, data_root, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert job(spark, f"{data_root}/sf0.01").count() > 0
