"""Jobs that compare the market over weeks, cities, roles and skills, and their reference SQL (DuckDB dialect)."""

from __future__ import annotations

from hirescope.operators import market
from hirescope.plans.reference_sql import cleaned_sql, with_jobs
from hirescope.plans.warehouse import jobs
from hirescope.session import checkpoint_root, table


def skill_cooccurrence_lift(spark, source_dir):
    checkpoint_root(spark)
    return market.skill_cooccurrence_lift(jobs(spark, source_dir))


def role_city_comparison(spark, source_dir):
    return market.role_city_comparison(jobs(spark, source_dir))


def hiring_trend_weekly(spark, source_dir):
    checkpoint_root(spark)
    return market.hiring_trend_weekly(table(spark, source_dir, "posting_records"), spark.conf.get("spark.sql.session.timeZone"))


def jobs_history(spark, source_dir):
    return market.jobs_history(table(spark, source_dir, "posting_records"))


def description_skills(spark, source_dir):
    checkpoint_root(spark)
    return market.description_skills(jobs(spark, source_dir))


SKILL_COOCCURRENCE_LIFT = with_jobs("""
    , t AS (SELECT job_url, unnest(skill_list) AS s FROM jobs), n AS (SELECT s, count(*) AS c FROM t GROUP BY s),
    p AS (SELECT a.s AS sa, b.s AS sb, count(*) AS c FROM t a JOIN t b ON a.job_url = b.job_url AND a.s < b.s GROUP BY 1, 2)
    SELECT sa AS skill_a, sb AS skill_b, p.c AS jobs, x.c AS jobs_a, y.c AS jobs_b,
           p.c / (SELECT count(*) FROM jobs)::DOUBLE AS support, p.c::DOUBLE * (SELECT count(*) FROM jobs) / (x.c * y.c) AS lift
    FROM p JOIN n x ON x.s = sa JOIN n y ON y.s = sb""")

_ROLES = """SELECT CASE WHEN contains(lower(job_title), 'data scientist') THEN 'Data Scientist'
    WHEN contains(lower(job_title), 'analyst') THEN 'Analyst' ELSE 'Other' END AS r, coalesce(location_clean, 'Unknown') AS c, * FROM jobs"""
ROLE_CITY_COMPARISON = with_jobs(" UNION ALL ".join(f"""
    SELECT {role} AS role, {city} AS city, count(*) AS jobs, count(salary_lpa_min) AS salaried,
           quantile_cont(salary_lpa_min::DOUBLE, 0.5) AS median_salary, 100.0 * avg(sql) AS sql_pct, 100.0 * avg(python) AS python_pct,
           100.0 * avg(excel) AS excel_pct, 100.0 * avg(power_bi) AS power_bi_pct, 100.0 * avg(tableau) AS tableau_pct,
           100.0 * avg(machine_learning) AS machine_learning_pct
    FROM ({_ROLES}) GROUP BY 1, 2 HAVING count(*) > 0""" for role in ("r", "'All'") for city in ("c", "'All'")))

HIRING_TREND_WEEKLY = with_jobs("""
    , s AS (SELECT job_url, date_trunc('week', min(scraped_at AT TIME ZONE 'UTC'))::DATE AS a,
                   date_trunc('week', max(scraped_at AT TIME ZONE 'UTC'))::DATE AS b FROM posting_records GROUP BY 1),
    p AS (SELECT a, b, coalesce(location_clean, 'Unknown') AS city FROM s JOIN jobs USING (job_url)),
    w AS (SELECT unnest(generate_series((SELECT min(a) FROM p), (SELECT max(b) FROM p), INTERVAL 7 DAY))::DATE AS week)
    SELECT week, c.city, count(*) FILTER (WHERE week BETWEEN a AND b) AS on_offer, count(*) FILTER (WHERE week = a) AS first_seen,
           count(*) FILTER (WHERE week = b) AS last_seen
    FROM w CROSS JOIN (SELECT DISTINCT city FROM p) c JOIN p ON p.city = c.city GROUP BY 1, 2""")

JOBS_HISTORY = f"""
    WITH r AS (SELECT DISTINCT ON (job_url, run_id) * FROM ({cleaned_sql('posting_records')})),
    s AS (SELECT *, {{'l': location_clean, 'e': experience_min, 's': salary_lpa_min, 'k': skill_list}} AS state FROM r),
    c AS (SELECT *, CASE WHEN row_number() OVER o = 1 OR lag(state) OVER o IS DISTINCT FROM state THEN 1 ELSE 0 END AS new
          FROM s WINDOW o AS (PARTITION BY job_url ORDER BY scraped_at, run_id)),
    v AS (SELECT *, sum(new) OVER (PARTITION BY job_url ORDER BY scraped_at, run_id) AS version FROM c),
    g AS (SELECT job_url, version, min(scraped_at) AS valid_from, count(*) AS records, any_value(location_clean) AS location_clean,
                 any_value(experience_min) AS experience_min, any_value(experience_level) AS experience_level,
                 any_value(salary_lpa_min) AS salary_lpa_min, any_value(skill_list) AS skill_list FROM v GROUP BY 1, 2)
    SELECT job_url, version::INTEGER AS version, valid_from, lead(valid_from) OVER (PARTITION BY job_url ORDER BY version) AS valid_to,
           records, location_clean, experience_min, experience_level, salary_lpa_min, skill_list FROM g"""


def reference_queries() -> dict[str, str]:
    return {"skill_cooccurrence_lift": SKILL_COOCCURRENCE_LIFT, "role_city_comparison": ROLE_CITY_COMPARISON,
            "hiring_trend_weekly": HIRING_TREND_WEEKLY, "jobs_history": JOBS_HISTORY}
