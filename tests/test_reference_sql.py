"""Each job with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from hirescope.plans import crawl, exports, history, refresh, reference_sql, streams, warehouse
from row_checks import assert_same_rows

MODULES = (warehouse, history, crawl, refresh, streams, exports)
TABLES = ("posting_records", "search_specs", "listing_pages", "detail_pages", "csv_exports")
ORDERED = {"jobs_by_level", "skill_demand_ranked", "skill_demand_stream", "view_jobs_by_level",
           "view_core_score_counts", "top_skills", "core_score_distribution", "core_score_counts", "salary_by_advanced_score",
           "combo_score_counts", "senior_skill_demand", "location_counts", "skill_demand_pct", "bi_demand",
           "null_profile", "preview"}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.all_queries()))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.normpath(os.path.join(data_root, folder))
    expected = duck(path).execute(reference_sql.all_queries()[name]).fetchall()
    df = job(name)(spark, path)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=name in ORDERED)
