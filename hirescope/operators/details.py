"""Detail pages to job details: parse once, extract fields with Column rules, join to listings.

The parse UDF returns candidate strings per field; which candidate wins (first accepted selector,
salary tiers, the key-skills label) is decided here by native array expressions, so the rules are
inspectable in the plan and stay out of Python. Pages are parsed where they are stored (a source
with fewer partitions than cores is first spread over them) and the HTML is dropped before any
keyed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import config
from hirescope.functions.text import contains_any, strip
from hirescope.functions.udfs import parse_detail, parse_page_text
from hirescope.operators.descriptions import clean_description

FETCH_KEYS = ("fetch_id", "run_id", "job_url", "fetched_at", "stored_at", "status")


def parsed_details(detail_pages: DataFrame) -> DataFrame:
    """Every fetch with its parse result (`p`); a failed fetch has a parse error 'no page'."""
    return detail_pages.select(*FETCH_KEYS, parse_detail(F.col("html")).alias("p"))


def page_texts(detail_pages: DataFrame) -> DataFrame:
    """Main heading and visible text of every fetch that returned a page; no field candidates are looked for."""
    arrived = detail_pages.filter(F.col("html").isNotNull())
    return (arrived.select("fetch_id", "run_id", "job_url", parse_page_text(F.col("html")).alias("page"))
            .select("fetch_id", "run_id", "job_url", "page.*").filter(F.col("body_text").isNotNull()))


def _first_line(c: Column) -> Column:
    return F.get(F.split(c, "\n"), 0)


def company_from_page(cands: Column) -> Column:
    """First selector whose text is 1-99 characters and still two or more once its first line is
    cleared of rating and review noise."""
    def clean(c):
        t = strip(c)
        company = strip(F.regexp_replace(strip(_first_line(t)), config.TITLE_NOISE, ""))
        return F.when((F.length(t) >= 1) & (F.length(t) < 100), company)
    return F.get(F.filter(F.transform(cands, clean), lambda x: F.length(x) > 1), 0)


def bounded_first(cands: Column, max_len: int) -> Column:
    """First candidate whose stripped text has 1 to max_len - 1 characters."""
    stripped = F.transform(cands, strip)
    return F.get(F.filter(stripped, lambda t: (F.length(t) >= 1) & (F.length(t) < max_len)), 0)


def salary_from_page(label_lines: Column, class_lines: Column, body: Column) -> Column:
    """Three tiers: lines near a 'salary' mention, lines of salary-like classes, a body pattern."""
    def marked(line):
        return contains_any(F.lower(line), config.SALARY_MARKERS)
    tier1 = F.get(F.filter(label_lines, lambda ln: marked(ln) & ~F.lower(ln).contains("year")
                           & ~F.lower(ln).contains("yrs")), 0)
    tier2 = F.get(F.filter(class_lines, lambda ln: marked(ln) & ~F.lower(ln).contains("year")), 0)
    tier3 = F.nullif(strip(F.regexp_substr(body, F.lit(config.SALARY_AMOUNT))), F.lit(""))
    return F.coalesce(tier1, tier2, tier3)


def key_skills_from_page(groups: Column, limit: int = 15) -> Column:
    """Anchors after the first key-skills label that has any valid one: 2-39 characters and not a
    site link; first-seen distinct, at most `limit`, joined by ', '."""
    noise = list(config.SKILL_ANCHOR_NOISE)
    valid = F.transform(groups, lambda g: F.filter(
        g, lambda t: (F.length(t) > 1) & (F.length(t) < 40) & ~F.lower(t).isin(*noise)))
    chosen = F.get(F.filter(valid, lambda g: F.size(g) > 0), 0)
    return F.nullif(F.array_join(F.slice(F.array_distinct(chosen), 1, limit), ", "), F.lit(""))


def page_metadata(body: Column) -> dict[str, Column]:
    """Company, experience, location, salary, posting time and applicants by the fixed patterns."""
    def group(pattern, idx):
        return F.nullif(F.regexp_extract(body, pattern, idx), F.lit(""))
    return {
        "company": F.nullif(strip(group(config.META_COMPANY, 1)), F.lit("")),
        "experience": group(config.EXPERIENCE_RANGE, 0),
        "location": group(config.META_LOCATION, 0),
        "salary": group(config.META_SALARY, 0),
        "posted_time": F.nullif(strip(group(config.META_POSTED, 1)), F.lit("")),
        "applicants": group(config.META_APPLICANTS, 1),
    }


def page_fields(parsed: DataFrame) -> DataFrame:
    """Per fetch: the page's own field values (no listing fallback yet) and its metadata block."""
    body = F.col("p.body_text")
    meta = page_metadata(body)
    return parsed.select(
        *FETCH_KEYS, F.col("p.error").alias("error"),
        F.col("p.title").alias("job_title"),
        company_from_page(F.col("p.company_cands")).alias("page_company"),
        bounded_first(F.col("p.location_cands"), 100).alias("page_location"),
        F.coalesce(bounded_first(F.col("p.experience_cands"), 50),
                   F.regexp_substr(body, F.lit(config.EXPERIENCE_RANGE))).alias("page_experience"),
        salary_from_page(F.col("p.salary_label_lines"), F.col("p.salary_class_lines"), body).alias("page_salary"),
        clean_description(body).alias("job_description"),
        key_skills_from_page(F.col("p.skill_anchor_groups")).alias("key_skills"),
        *[v.alias(f"meta_{k}") for k, v in meta.items()],
    )


def latest_success(fields: DataFrame) -> DataFrame:
    """Per (run, URL), the latest fetch that returned a page, ties by greatest fetch_id."""
    w = Window.partitionBy("run_id", "job_url").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    ok = fields.filter(F.col("error").isNull())
    return ok.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def job_details(listing_rows: DataFrame, fields: DataFrame) -> DataFrame:
    """One record per listing whose detail page arrived.

    Company is the listing's when present, else the page's, else the metadata block's; location,
    experience and salary are the page's, else the metadata block's; posting time and applicants
    come from the metadata block only.
    """
    pages = latest_success(fields)
    joined = listing_rows.select("run_id", "job_url", F.col("company").alias("listing_company")).join(
        pages, ["run_id", "job_url"])
    return joined.select(
        "run_id", "job_url", "fetch_id", "fetched_at", "job_title",
        F.coalesce(F.nullif(strip(F.col("listing_company")), F.lit("")), F.col("page_company"),
                   F.col("meta_company")).alias("company"),
        F.coalesce("page_location", "meta_location").alias("location"),
        F.coalesce("page_experience", "meta_experience").alias("experience"),
        F.coalesce("page_salary", "meta_salary").alias("salary"),
        F.col("meta_posted_time").alias("posted_time"), F.col("meta_applicants").alias("applicants"),
        "job_description", "key_skills")


def failed_detail_pages(listing_rows: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Listing URLs of a run whose detail page never arrived or only failed: the detail stage's
    rejects, with attempts, the last status and the reason."""
    attempts = detail_pages.groupBy("run_id", "job_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("html").isNotNull()).alias("_arrived"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"))
    urls = listing_rows.select("run_id", "job_url")
    joined = urls.join(attempts, ["run_id", "job_url"], "left")
    n = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    return (joined.filter(F.coalesce(F.col("_arrived"), F.lit(0)) == 0)
            .select("run_id", "job_url", n.alias("attempts"), F.col("last_status").cast("int"),
                    F.when(n == 0, "missing").otherwise("fetch_failed").alias("error")))


def field_sources(listing_rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Per run and field: how many job-detail records took the value from the listing, the page's
    selectors or its metadata block, or found none; a drop in 'page' flags a broken selector."""
    pages = latest_success(fields)
    joined = listing_rows.select("run_id", "job_url", F.nullif(strip(F.col("company")), F.lit("")).alias("lc")).join(
        pages, ["run_id", "job_url"])

    def source(listing, page, meta):
        expr = F.when(listing.isNotNull(), "listing") if listing is not None else None
        expr = expr.when(page.isNotNull(), "page") if expr is not None else F.when(page.isNotNull(), "page")
        return expr.when(meta.isNotNull(), "metadata").otherwise("missing")

    per_field = [
        ("company", source(F.col("lc"), F.col("page_company"), F.col("meta_company"))),
        ("location", source(None, F.col("page_location"), F.col("meta_location"))),
        ("experience", source(None, F.col("page_experience"), F.col("meta_experience"))),
        ("salary", source(None, F.col("page_salary"), F.col("meta_salary"))),
        ("key_skills", source(None, F.col("key_skills"), F.lit(None))),
        ("job_description", source(None, F.col("job_description"), F.lit(None))),
    ]
    rows = joined.select("run_id", F.inline(F.array(*[F.struct(F.lit(n).alias("field"), s.alias("source"))
                                                      for n, s in per_field])))
    return rows.groupBy("run_id", "field", "source").agg(F.count(F.lit(1)).alias("postings"))


def refetch_queue(listing_rows: DataFrame, listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Listed postings whose page arrived in no run, as the next crawl needs them: one row per URL, described by the
    latest run that lists it, with the number of runs that list it and what became of the attempts so far."""
    runs = listing_pages.groupBy("run_id").agg(F.max("fetched_at").alias("run_at"))
    card = F.struct("job_title", "company", "location", "experience", "posted_time", "city", "page_no")
    listed = listing_rows.join(runs, "run_id").groupBy("job_url").agg(
        F.max_by(card, F.struct("run_at", "run_id")).alias("card"), F.count(F.lit(1)).alias("listed_runs"))
    fetched = detail_pages.groupBy("job_url").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("html").alias("arrived"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"))
    return (listed.join(fetched, "job_url", "left").filter(F.coalesce("arrived", F.lit(0)) == 0)
            .select("job_url", "card.*", "listed_runs", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status"))
