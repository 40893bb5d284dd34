"""Declared schemas of the source tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

from hirescope.config import FLAG_COLUMNS, SCORES

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The nine text fields a detail page yields, in record order (job_url comes last in a record).
DETAIL_TEXT_COLUMNS = (
    "job_title", "company", "location", "experience", "salary", "posted_time", "applicants",
    "job_description", "key_skills",
)
JOB_DETAILS_COLUMNS = DETAIL_TEXT_COLUMNS + ("job_url",)

SEARCH_SPECS = _struct(
    ("spec_id", L), ("role", S), ("cities", T.ArrayType(S)), ("max_pages", I), ("base_url", S),
    ("created_at", TS),
)
LISTING_PAGES = _struct(
    ("page_id", L), ("run_id", L), ("spec_id", L), ("city", S), ("city_rank", I), ("page_no", I),
    ("url", S), ("fetched_at", TS), ("html", S),
)
DETAIL_PAGES = _struct(
    ("fetch_id", L), ("run_id", L), ("job_url", S), ("fetched_at", TS), ("stored_at", TS),
    ("status", I), ("html", S),
)
POSTING_RECORDS = _struct(
    ("run_id", L), ("scraped_at", TS), ("job_url", S), *[(c, S) for c in DETAIL_TEXT_COLUMNS],
)
CSV_EXPORTS = _struct(
    ("export_id", L), ("run_id", L), ("file_name", S), ("exported_at", TS), ("content", S),
)

SOURCES = {
    "search_specs": SEARCH_SPECS,
    "listing_pages": LISTING_PAGES,
    "detail_pages": DETAIL_PAGES,
    "posting_records": POSTING_RECORDS,
    "csv_exports": CSV_EXPORTS,
}

# The cleaned jobs table.
JOBS = _struct(
    ("job_url", S), ("run_id", L), ("scraped_at", TS), *[(c, S) for c in DETAIL_TEXT_COLUMNS],
    ("location_clean", S), ("experience_min", I), ("experience_level", S),
    ("salary_lpa_min", T.DecimalType(12, 2)), ("skill_list", T.ArrayType(S)), ("is_data_role", I),
    *[(c, I) for c in FLAG_COLUMNS], *[(s[0], I) for s in SCORES],
)
JOBS_COLUMNS = tuple(f.name for f in JOBS.fields)

LISTINGS = _struct(
    ("run_id", L), ("job_url", S), ("job_title", S), ("company", S), ("location", S),
    ("experience", S), ("posted_time", S), ("city", S), ("city_rank", I), ("page_no", I),
    ("card_pos", I),
)

# One parsed search-result card.
CARD = _struct(
    ("promoted", T.BooleanType()), ("job_title", S), ("company", S), ("location", S),
    ("experience", S), ("posted_time", S), ("job_url", S),
)

# What one parse of a detail page yields: text, heading and candidate strings for each field.
PARSED_DETAIL = _struct(
    ("title", S), ("body_text", S), ("error", S),
    ("company_cands", T.ArrayType(S)), ("location_cands", T.ArrayType(S)),
    ("experience_cands", T.ArrayType(S)), ("salary_label_lines", T.ArrayType(S)),
    ("salary_class_lines", T.ArrayType(S)), ("skill_anchors", T.ArrayType(S)),
)

# One record of an exported CSV file, before typing: position, fields and why it is rejected.
CSV_RECORD = _struct(
    ("row_no", I), ("fields", T.ArrayType(S)), ("reason", S),
)
