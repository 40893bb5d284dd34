"""Jobs over search specs and fetched search-result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators import listings as L
from hirescope.session import table
from hirescope.sources import warehouse


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "listing_pages")


def crawl_frontier(spark, source_dir):
    return L.crawl_frontier(table(spark, source_dir, "search_specs"))


def listing_cards(spark, source_dir):
    return L.listing_cards(_pages(spark, source_dir))


def listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings of every crawl run (lazy, not written)."""
    return L.listings(_pages(spark, source_dir))


def listings_extract(spark, source_dir):
    """Extracts the listings of every run and writes them to catalog table `listings`."""
    return warehouse.load_table(listings(spark, source_dir), "listings")


def frontier_remaining(spark, source_dir):
    return L.frontier_remaining(_pages(spark, source_dir), table(spark, source_dir, "search_specs"))


def crawl_yield_by_city(spark, source_dir):
    return L.crawl_yield_by_city(_pages(spark, source_dir))


def cross_city_duplicates(spark, source_dir):
    return L.cross_city_duplicates(_pages(spark, source_dir))


def approx_distinct_postings_by_city(spark, source_dir):
    return L.distinct_postings_by_city(listings(spark, source_dir))
