"""Search specs and fetched search-result pages to listings.

Pages are parsed where they are stored (a narrow step); only the small card arrays travel through
the shuffles. The page-level steps share one hash partitioning on (run_id, city_rank), which
satisfies both the latest-fetch window and the per-city pagination cutoff, so they run in one
exchange; the per-run URL deduplication is the only other shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import config
from hirescope.functions.udfs import parse_cards

CARD_FIELDS = ("job_title", "company", "location", "experience", "posted_time")


def search_url(base_url: Column, role: Column, city: Column, page_no: Column) -> Column:
    """Address of a search-result page: {base}/{role}-jobs-in-{slug}, plus -{n}?page={n} after page 1."""
    slugs = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in config.CITY_SLUGS.items()))
    low = F.lower(city)
    slug = F.coalesce(F.try_element_at(slugs, low), low)
    base = F.regexp_replace(base_url, r"/\z", "")
    suffix = F.when(page_no > 1, F.concat(F.lit("-"), page_no.cast("string"), F.lit("?page="),
                                          page_no.cast("string"))).otherwise(F.lit(""))
    return F.concat(base, F.lit("/"), F.translate(role, " ", "-"), F.lit("-jobs-in-"), slug, suffix)


def crawl_frontier(specs: DataFrame) -> DataFrame:
    """Every (spec, city, page) to fetch, cities in configured order, pages 1 to the limit."""
    cities = specs.select("spec_id", "role", "base_url", "max_pages",
                          F.posexplode("cities").alias("city_rank", "city")).filter("max_pages >= 1")
    pages = cities.withColumn("page_no", F.explode(F.sequence(F.lit(1), F.col("max_pages"))))
    return pages.select("spec_id", F.col("city_rank").cast("int"), F.col("page_no").cast("int"), "city",
                        search_url(F.col("base_url"), F.col("role"), F.col("city"), F.col("page_no")).alias("url"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Listing pages with their cards parsed (NULL for a failed fetch) and the HTML dropped."""
    cards = parse_cards(F.col("html"), F.col("url"))
    return pages.select("page_id", "run_id", "spec_id", "city", "city_rank", "page_no", "url", "fetched_at",
                        cards.alias("cards")).withColumn(
        "n_cards", F.when(F.col("cards").isNotNull(), F.size("cards")))


def card_rows(parsed: DataFrame, keep=("page_id",)) -> DataFrame:
    """One row per card, with card_pos counted from 0 in document order per page."""
    return parsed.select(*keep, F.posexplode("cards").alias("card_pos", "card")).select(
        *keep, F.col("card_pos").cast("int"), "card.*")


def latest_fetches(parsed: DataFrame) -> DataFrame:
    """One fetch per (run, city, page): the latest by fetched_at, ties by greatest page_id."""
    by_city = parsed.repartition("run_id", "city_rank")
    w = Window.partitionBy("run_id", "city_rank", "page_no").orderBy(F.col("fetched_at").desc(),
                                                                     F.col("page_id").desc())
    return by_city.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def before_cutoff(latest: DataFrame) -> DataFrame:
    """Pages before their city's first page without cards; a failed fetch neither yields nor ends."""
    w = Window.partitionBy("run_id", "city_rank")
    stop = F.min(F.when(F.col("n_cards") == 0, F.col("page_no"))).over(w)
    return latest.withColumn("_stop", stop).filter(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop"))) \
        .drop("_stop")


def kept_cards(parsed: DataFrame) -> DataFrame:
    """Cards listings see: latest fetch per page, pages before the cutoff, cards with a link."""
    pages = before_cutoff(latest_fetches(parsed))
    cards = card_rows(pages, keep=("run_id", "city", "city_rank", "page_no"))
    return cards.filter(F.col("job_url").isNotNull())


def first_card_per_url(cards: DataFrame) -> DataFrame:
    """Per run, the first card of each exact URL by (city_rank, page_no, card_pos)."""
    w = Window.partitionBy("run_id", "job_url").orderBy("city_rank", "page_no", "card_pos")
    return cards.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


LISTING_COLUMNS = ("run_id", "job_url", *CARD_FIELDS, "city", "city_rank", "page_no", "card_pos")


def listings(pages: DataFrame) -> DataFrame:
    """Listing pages to listings: one row per run and distinct posting URL."""
    return first_card_per_url(kept_cards(parsed_pages(pages))).select(*LISTING_COLUMNS)


def listing_cards(pages: DataFrame) -> DataFrame:
    """Every card of every fetched page, before cutoff and deduplication."""
    parsed = parsed_pages(pages.filter(F.col("html").isNotNull()))
    return card_rows(parsed).select("page_id", "card_pos", "promoted", *CARD_FIELDS, "job_url")


def cross_city_duplicates(pages: DataFrame) -> DataFrame:
    """Postings a run showed under two or more cities, with the city the listings kept."""
    cards = kept_cards(parsed_pages(pages))
    first = F.min(F.struct("city_rank", "page_no", "card_pos", "city"))
    return (cards.groupBy("run_id", "job_url")
            .agg(F.count_distinct("city_rank").alias("cities"), F.count(F.lit(1)).alias("appearances"),
                 first.alias("_first"))
            .filter(F.col("cities") >= 2)
            .select("run_id", "job_url", "cities", "appearances", F.col("_first.city").alias("kept_city")))


def crawl_yield_by_city(pages: DataFrame) -> DataFrame:
    """Per run and city: fetches, pages, failed pages, last page, cards and distinct card URLs.

    Each page is parsed once: its latest fetch carries the number of fetches, and becomes one row per card, of
    which the first stands for the page.
    """
    same_page = Window.partitionBy("run_id", "city_rank", "page_no")
    fetched = (parsed_pages(pages).repartition("run_id", "city_rank")
               .withColumn("fetches", F.count(F.lit(1)).over(same_page)).withColumn("city", F.min("city").over(same_page)))
    newest = same_page.orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    latest = fetched.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1)
    cards = latest.select("run_id", "city_rank", "city", "page_no", "fetches", "n_cards", F.posexplode_outer("cards").alias("at", "card"))
    is_page = F.coalesce(F.col("at"), F.lit(0)) == 0
    return cards.groupBy("run_id", "city_rank").agg(
        F.min("city").alias("city"), F.sum(F.when(is_page, F.col("fetches"))).alias("fetches"),
        F.count(F.when(is_page, F.col("page_no"))).alias("pages"), F.count_if(F.col("n_cards").isNull()).alias("failed_pages"),
        F.max("page_no").alias("last_page"), F.count("at").alias("cards"), F.count_distinct("card.job_url").alias("distinct_urls"))


def frontier_remaining(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Result pages a stopped crawl still has to fetch, up to each city's end of results."""
    runs = pages.select("run_id", "spec_id").distinct()
    frontier = runs.join(crawl_frontier(specs), "spec_id")
    done = parsed_pages(pages).filter(F.col("cards").isNotNull()).groupBy("run_id", "city_rank", "page_no").agg(
        F.min("n_cards").alias("_least_cards"))
    # A page past the frontier can't end it, so the end of results is found among the frontier's own pages.
    finish = F.min(F.when(F.col("_least_cards") == 0, F.col("page_no"))).over(Window.partitionBy("run_id", "city_rank"))
    return (frontier.join(done, ["run_id", "city_rank", "page_no"], "left").withColumn("_finish", finish)
            .filter(F.col("_least_cards").isNull() & (F.col("_finish").isNull() | (F.col("page_no") < F.col("_finish"))))
            .select("run_id", "spec_id", "city_rank", "page_no", "city", "url"))


def distinct_postings_by_city(listing_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct posting URLs per search city across all runs."""
    return listing_rows.groupBy("city").agg(F.approx_count_distinct("job_url", rsd).alias("approx_postings"))
