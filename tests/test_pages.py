"""Search-result and detail pages: parsing helpers, frontier, cutoff, deduplication, field rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.functions import html
from hirescope.operators import details as D
from hirescope.operators import listings as L
from hirescope.plans import scrape
from hirescope.schemas import LISTING_PAGES, SEARCH_SPECS

BASE = "https://www.board.example"


def card(title="T", href="/job-listings-1", extra="", cls="cust-job-tuple"):
    anchor = f'<a class="title" href="{href}">{title}</a>' if href is not None else f'<a class="title">{title}</a>'
    return (f'<div class="{cls}">{anchor}<a class=" comp-name x">Acme &amp; Co</a>'
            f'<span class="locWdth"> Pune </span><span class="expwdth">2-5 Yrs</span>{extra}</div>')


def page(*cards):
    return f"<html><head><title>x</title></head><body><div class='srp-list'>{''.join(cards)}</div></body></html>"


def test_card_fields_and_links():
    cards = html.listing_cards(page(card(), card(href=None, extra='<a href="/job-listings-7">more</a>'),
                                    card(href=None), card(cls="srp-job-promotion")), f"{BASE}/s?page=2")
    assert [c["job_url"] for c in cards] == [f"{BASE}/job-listings-1", f"{BASE}/job-listings-7", None,
                                             f"{BASE}/job-listings-1"]
    assert cards[0]["company"] == "Acme & Co" and cards[0]["location"] == "Pune" and cards[0]["posted_time"] is None
    assert [c["promoted"] for c in cards] == [False, False, False, True]


def test_unclosed_tags_and_script_text():
    doc = html.parse("<body><p>one<p>two<script>if (a</p>) {}</script><b>three</body>")
    assert doc.text(doc.body()) == "one\ntwothree"


def test_search_urls(spark):
    specs = spark.createDataFrame([(1, "data analyst", ["Bengaluru", "Pune"], 3, BASE + "/", dt.datetime(2026, 1, 1))],
                                  SEARCH_SPECS)
    urls = {(r.city, r.page_no): r.url for r in L.crawl_frontier(specs).collect()}
    assert urls[("Bengaluru", 1)] == f"{BASE}/data-analyst-jobs-in-bengaluru-bangalore"
    assert urls[("Pune", 3)] == f"{BASE}/data-analyst-jobs-in-pune-3?page=3"
    assert len(urls) == 6


def pages_df(spark, rows):
    t = dt.datetime(2026, 2, 1)
    data = [(i, run, 1, city, rank, no, f"{BASE}/p{no}", t + dt.timedelta(minutes=m), body)
            for i, (run, city, rank, no, m, body) in enumerate(rows)]
    return spark.createDataFrame(data, LISTING_PAGES)


def test_cutoff_dedup_and_refetch(spark):
    rows = [
        (1, "A", 0, 1, 0, page(card(href="/job-listings-1"), card(href="/job-listings-2"))),
        (1, "A", 0, 2, 1, page(card(href="/job-listings-3"))),
        (1, "A", 0, 3, 2, page()),                                   # empty page ends city A
        (1, "A", 0, 4, 3, page(card(href="/job-listings-4"), card(href="/job-listings-5"))),
        (1, "B", 1, 1, 4, page(card(href="/job-listings-1"))),       # duplicate: A keeps it
        (1, "B", 1, 2, 5, None),                                     # failed fetch ends nothing
        (1, "B", 1, 3, 6, page(card(href="/job-listings-6"))),
        (1, "B", 1, 3, 7, page(card(href="/job-listings-9"))),       # refetch replaces page 3
    ]
    out = {r.job_url.rsplit("-", 1)[1]: r for r in L.listings(pages_df(spark, rows)).collect()}
    assert set(out) == {"1", "2", "3", "9"}
    assert out["1"].city == "A" and out["1"].card_pos == 0 and out["9"].page_no == 3
    dups = L.cross_city_duplicates(pages_df(spark, rows)).collect()
    assert [(r.cities, r.kept_city) for r in dups] == [(2, "A")]


def test_detail_field_rules(spark):
    made_up_page = (  # made up for the test
        "<html><body><h1> Analyst </h1><div class='comp-name'>Acme Labs4.1 250 Reviews</div>"
        "<div class='block'>Apply</div><p>Needs 3 - 5 Years</p><div>Up to 9 LPA bonus</div><div>Salary</div>"
        "<div>4-6 Lacs</div><div class='x'>Key Skills</div><a>SQL</a><a>sql</a><a>SQL</a><a>R</a><a>Careers</a>"
        "<p>Posted: 2 days ago | Applicants: 100+</p></body></html>")
    df = spark.createDataFrame([(1, 1, "u", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), 200, made_up_page)],
                               "fetch_id long, run_id long, job_url string, fetched_at timestamp, stored_at timestamp, "
                               "status int, html string")
    r = D.page_fields(D.parsed_details(df)).first()
    assert r.job_title == "Analyst" and r.page_company == "Acme Labs" and r.page_location == "Apply"
    assert r.page_experience == "3 - 5 Years" and r.page_salary == "Up to 9 LPA bonus"
    assert r.key_skills == "SQL, sql" and r.meta_posted_time == "2 days ago" and r.meta_applicants == "100+"


def test_all_detail_pages_parse(spark, data_root):
    from hirescope.session import table
    parsed = D.parsed_details(table(spark, f"{data_root}/sf0.01", "detail_pages"))
    bad = parsed.filter(F.col("p.error").isNotNull() & F.col("fetch_id").isNotNull()
                        & ~F.col("p.error").startswith("no page"))
    assert bad.count() == 0


def test_failed_detail_pages_reasons(spark, data_root):
    from hirescope.plans import scrape
    rows = scrape.failed_detail_pages(spark, f"{data_root}/sf0.01").collect()
    assert rows and all((r.attempts == 0) == (r.error == "missing") for r in rows)


def test_field_sources_cover_every_record(spark, data_root):
    from hirescope.plans import scrape
    sf = f"{data_root}/sf0.01"
    sources = scrape.detail_field_sources(spark, sf)
    n = scrape.job_details(spark, sf).count()
    per_field = {r.field: r.total for r in sources.groupBy("field").agg(F.sum("postings").alias("total")).collect()}
    assert per_field and all(v == n for v in per_field.values())


def test_page_text_needs_no_candidates_and_nested_pages_stay_cheap():
    page = "<body><h1>Data Analyst</h1>" + "<div>" * 3000 + "Salary: 5-7 Lacs<p hidden>no</p>" + "</div>" * 3000 + "<p>End</p></body>"
    assert html.heading_and_text(page) == {"title": "Data Analyst", "body_text": "Data Analyst\nSalary: 5-7 Lacs\nEnd"}
    found = html.detail_candidates(page)
    assert found["body_text"] == html.heading_and_text(page)["body_text"]
    assert found["salary_label_lines"] == ["Data Analyst", "Salary: 5-7 Lacs", "End"]


@pytest.mark.parametrize("job", [scrape.job_details_extract, scrape.page_text, scrape.page_metadata], ids=lambda job: job.__name__)
def test_pages_reach_python_in_small_batches(spark, data_root, job):
    """Arrow's batches hold thousands of pages, which a worker would have in memory at once."""
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
