"""Market views over postings: weekly offer per city, role comparison, skill bundles and posting history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.config import FLAG_OF
from hirescope.functions.text import na_to_null
from hirescope.operators.cleaning import clean_postings, location_clean
from hirescope.schemas import DETAIL_TEXT_COLUMNS

COMPARED_TOOLS = {"sql_pct": "SQL", "python_pct": "Python", "excel_pct": "Excel", "power_bi_pct": "Power BI",
                  "tableau_pct": "Tableau", "machine_learning_pct": "Machine Learning"}


def skill_cooccurrence_lift(jobs: DataFrame) -> DataFrame:
    """Per pair of skill tokens that a posting has together: postings, support and lift over independence.

    Single tokens are counted in the same pass, as pairs of a token with itself, and all postings as the pair of
    nulls. The counts are checkpointed, so the postings are read once.
    """
    skills = F.col("skill_list")
    own = F.transform(skills, lambda a: F.struct(a.alias("skill_a"), a.alias("skill_b")))
    pairs = F.flatten(F.transform(skills, lambda a: F.transform(
        F.filter(skills, lambda b: b > a), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    none = F.lit(None).cast("string")
    posting = F.array(F.struct(none.alias("skill_a"), none.alias("skill_b")))
    counts = (jobs.select(F.inline(F.concat(posting, own, pairs))).groupBy("skill_a", "skill_b")
              .agg(F.count(F.lit(1)).alias("jobs")).checkpoint())
    total = counts.filter("skill_a is null").select(F.col("jobs").alias("n"))
    single = counts.filter("skill_a = skill_b")
    return (counts.filter("skill_a <> skill_b")
            .join(single.select("skill_a", F.col("jobs").alias("jobs_a")), "skill_a")
            .join(single.select("skill_b", F.col("jobs").alias("jobs_b")), "skill_b")
            .join(F.broadcast(total))  # one row
            .select("skill_a", "skill_b", "jobs", "jobs_a", "jobs_b", (F.col("jobs") / F.col("n")).alias("support"),
                    (F.col("jobs").cast("double") * F.col("n") / (F.col("jobs_a").cast("double") * F.col("jobs_b"))).alias("lift")))


def role_city_comparison(jobs: DataFrame) -> DataFrame:
    """Postings, pay and tool demand per role and city, with totals per role, per city and overall ('All').

    Postings shrink to one row per role, city and salary first; the totals repeat only those rows.
    """
    title = F.lower("job_title")
    role = F.when(title.contains("data scientist"), "Data Scientist").when(title.contains("analyst"), "Analyst").otherwise("Other")
    counts = jobs.groupBy(role.alias("r"), F.coalesce("location_clean", F.lit("Unknown")).alias("c"),
                          F.col("salary_lpa_min").cast("double").alias("salary")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(FLAG_OF[skill]).alias(name) for name, skill in COMPARED_TOOLS.items()])
    return counts.cube("r", "c").agg(
        F.when(F.grouping("r") == 1, "All").otherwise(F.col("r")).alias("role"),
        F.when(F.grouping("c") == 1, "All").otherwise(F.col("c")).alias("city"),
        F.sum("n").alias("jobs"), F.coalesce(F.sum(F.when(F.col("salary").isNotNull(), F.col("n"))), F.lit(0)).alias("salaried"),
        F.percentile("salary", 0.5, F.col("n")).alias("median_salary"),
        *[(100 * F.sum(name) / F.sum("n")).alias(name) for name in COMPARED_TOOLS]).drop("r", "c")


def _week(time: Column, session_tz: str) -> Column:
    """Monday of the UTC week of a timestamp."""
    return F.trunc(F.to_date(F.to_utc_timestamp(time, session_tz)), "week")


def hiring_trend_weekly(records: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Per week and city: postings on offer, seen for the first time and seen for the last time.

    Postings shrink to one count per (city, week) of arrival and departure before any window, so a window holds
    one row per week of a city.
    """
    latest = F.max_by("location", F.struct("scraped_at", "run_id"))
    spans = records.groupBy("job_url").agg(
        F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"), latest.alias("location"))
    city = F.coalesce(location_clean(na_to_null(F.col("location"))), F.lit("Unknown"))
    event = lambda at, seen, gone: F.struct(_week(F.col(at), session_tz).alias("week"), F.lit(seen).alias("came"), F.lit(gone).alias("went"))
    events = (spans.select(city.alias("city"), F.inline(F.array(event("first", 1, 0), event("last", 0, 1))))
              .groupBy("city", "week").agg(F.sum("came").alias("first_seen"), F.sum("went").alias("last_seen")).checkpoint())
    weeks = events.agg(F.min("week").alias("a"), F.max("week").alias("b")).filter("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("interval 7 days"))).alias("week"))
    grid = events.select("city").distinct().join(F.broadcast(weeks))  # one row per week of the table's span
    until = Window.partitionBy("city").orderBy("week")
    filled = grid.join(events, ["city", "week"], "left").fillna(0, ["first_seen", "last_seen"])
    on_offer = F.sum(F.col("first_seen") - F.col("last_seen")).over(until) + F.col("last_seen")
    return filled.select("week", "city", on_offer.alias("on_offer"), "first_seen", "last_seen")


STATE = ("location_clean", "experience_min", "salary_lpa_min", "skill_list")


def jobs_history(records: DataFrame) -> DataFrame:
    """Every state that a posting went through, with its period of validity; the last one is open.

    A version is a longest run of records, by (scraped_at, run_id), with equal cleaned values.
    """
    distinct = records.select("job_url", "run_id", "scraped_at", *DETAIL_TEXT_COLUMNS).dropDuplicates(["job_url", "run_id"])
    cleaned = clean_postings(distinct).select("job_url", "run_id", "scraped_at", "experience_level", F.struct(*STATE).alias("state"))
    order = Window.partitionBy("job_url").orderBy("scraped_at", "run_id")
    changed = F.lag("state").over(order).isNull() | ~F.lag("state").over(order).eqNullSafe(F.col("state"))
    numbered = cleaned.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order).cast("int"))
    versions = numbered.groupBy("job_url", "version").agg(
        F.min("scraped_at").alias("valid_from"), F.count(F.lit(1)).alias("records"),
        F.first("state").alias("state"), F.first("experience_level").alias("experience_level"))
    following = F.lead("valid_from").over(Window.partitionBy("job_url").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "job_url", "version", "valid_from", "valid_to", "records", "state.location_clean", "state.experience_min",
        "experience_level", "state.salary_lpa_min", "state.skill_list")


def description_skills(jobs: DataFrame) -> DataFrame:
    """Skills of the common vocabulary that a posting's description names, and whether its key skills list them.

    A skill is looked for only in descriptions that contain its first word, so postings meet the vocabulary in a
    join on words. The match itself is exact, with no letter or digit on either side.
    """
    first_word = lambda c: F.regexp_extract(c, r"[\p{L}\p{N}]+", 0)
    vocabulary = jobs.select(F.explode("skill_list").alias("skill")).distinct().withColumn("word", first_word(F.col("skill")))
    text = F.lower("job_description")
    described = jobs.filter("job_description is not null").select("job_url", text.alias("text"), "skill_list").checkpoint()
    # The empty word stands for skills made of signs alone.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))
    candidates = (described.select("job_url", F.explode(words).alias("word")).join(vocabulary, "word")
                  .groupBy("job_url").agg(F.collect_list("skill").alias("candidates")))
    quoted = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace("skill", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    return (described.join(candidates, "job_url").select("job_url", "text", "skill_list", F.explode("candidates").alias("skill"))
            .filter(F.regexp_like("text", quoted))
            .select("job_url", "skill", F.array_contains("skill_list", F.col("skill")).alias("listed")))
