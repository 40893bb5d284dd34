"""Reference SQL (DuckDB dialect) for the jobs table and its reports, used to test the Spark jobs.

Each query reads the source tables registered as views under their own names. Rounding is
half-to-even, done in integer arithmetic on exact sums; means are sum / count as double.
"""

from __future__ import annotations

from hirescope import config
from hirescope.config import FLAG_OF, SKILL_NAMES

# White space as Python's str.strip sees it; RE2's \s alone is ASCII-only.
WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in_list(values) -> str:
    return ", ".join(_q(v) for v in values)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _any_contains(x: str, words) -> str:
    return "(" + " OR ".join(f"contains({x}, {_q(w)})" for w in words) + ")"


def _half_even(num: str, den: str) -> str:
    """num / den rounded half-to-even to an integer, for num >= 0 and den > 0 (integers)."""
    q, r = f"(({num}) // ({den}))", f"(({num}) % ({den}))"
    return (f"(CASE WHEN 2 * {r} > ({den}) THEN {q} + 1 WHEN 2 * {r} = ({den}) THEN {q} + {q} % 2 "
            f"ELSE {q} END)")


def _mean(x: str) -> str:
    return f"CAST(sum({x}) AS DOUBLE) / count({x})"


def _mean2(x: str) -> str:
    """Mean of a two-decimal salary rounded half-to-even to 2 decimals."""
    cents = f"CAST(sum(CAST(round({x} * 100) AS BIGINT)) AS BIGINT)"
    return f"CASE WHEN count({x}) = 0 THEN NULL ELSE {_half_even(cents, f'count({x})')} / 100.0 END"


def _pct(part: str, whole: str) -> str:
    return (f"CASE WHEN ({whole}) = 0 THEN NULL ELSE "
            f"CAST({_half_even(f'1000 * CAST({part} AS BIGINT)', f'CAST({whole} AS BIGINT)')} AS DOUBLE) / 10 END")


def _py_regex(p: str) -> str:
    """A Java pattern of the configuration in RE2 form: Unicode white space spelled out."""
    return p.replace("(?U)", "").replace(r"\s", WS)


def cleaned_sql(source: str, decimal_salary: bool = True, missing_level: str = "Unknown") -> str:
    """SELECT of the cleaned columns over a relation with job_url, run_id, scraped_at and the text fields."""
    na = _in_list(config.NA_TOKENS)
    text = ["job_title", "company", "location", "experience", "salary", "posted_time", "applicants",
            "job_description", "key_skills"]
    nulled = ", ".join(f"CASE WHEN {c} IN ({na}) THEN NULL ELSE {c} END AS {c}" for c in text)
    pattern = _py_regex(config.SALARY_LPA_DECIMAL if decimal_salary else config.SALARY_LPA_WHOLE)
    alias = " ".join(f"WHEN t = {_q(k)} THEN {_q(v)}" for k, v in config.SKILL_ALIASES.items())
    skills = (
        f"coalesce(list_sort(list_distinct(list_filter(list_transform(list_filter(list_transform("
        f"regexp_split_to_array(lower(key_skills), '[,\\n]+'), lambda t: {_strip('t')}), "
        f"lambda t: t <> '' AND NOT regexp_matches(t, '\\d') AND NOT contains(t, 'review') "
        f"AND NOT {_any_contains('t', config.SKILL_JUNK_PHRASES)}), "
        f"lambda t: CASE {alias} ELSE t END), lambda t: length(t) >= 2))), [])")
    loc = " ".join(f"WHEN {_any_contains('lower(location)', words)} THEN {_q(label)}"
                   for label, words in config.LOCATION_RULES)
    salary = (
        f"CASE WHEN contains(lower(salary), 'not disclosed') THEN NULL ELSE TRY_CAST(NULLIF(regexp_extract("
        f"list_filter(string_split(lower(salary), chr(10)), lambda p: NOT (contains(p, 'years') AND NOT "
        f"contains(p, 'lacs') AND NOT contains(p, 'lpa')) AND regexp_matches(p, {_q(pattern)}))[1], "
        f"{_q(pattern)}, 1), '') AS DECIMAL(12,2)) END")
    flags = []
    for _, col, words, exact in config.TAXONOMY:
        if exact:
            flags.append(f"CAST(list_contains(skill_list, {_q(words[0])}) AS INTEGER) AS {col}")
        else:
            flags.append(f"CAST(len(list_filter(skill_list, lambda s: {_any_contains('s', words)})) > 0 AS INTEGER) AS {col}")
    role = f"CAST(len(list_filter(skill_list, lambda s: {_any_contains('s', config.DATA_ROLE_TERMS)})) > 0 AS INTEGER)"
    scores = ", ".join(f"{' + '.join(fl)} AS {sc}" for sc, _, fl in config.SCORES)
    return f"""
    WITH n AS (SELECT job_url, run_id, scraped_at, {nulled} FROM {source}),
    s AS (SELECT *, {skills} AS skill_list,
                 TRY_CAST(NULLIF(regexp_extract(experience, '(\\d+)', 1), '') AS INTEGER) AS experience_min
          FROM n),
    f AS (SELECT *, {', '.join(flags)}, {role} AS is_data_role FROM s)
    SELECT job_url, run_id, scraped_at, job_title, company, location, experience, salary, posted_time,
           applicants, job_description, NULLIF(array_to_string(skill_list, ', '), '') AS key_skills,
           CASE WHEN location IS NULL THEN NULL {loc} ELSE 'Other' END AS location_clean,
           experience_min,
           CASE WHEN experience_min IS NULL THEN {_q(missing_level)} WHEN experience_min <= 2 THEN 'Entry'
                WHEN experience_min <= 5 THEN 'Mid' ELSE 'Senior' END AS experience_level,
           {salary} AS salary_lpa_min, skill_list, is_data_role,
           {', '.join(c for _, c, _, _ in config.TAXONOMY)}, {scores}
    FROM f"""


LATEST = ("(SELECT * FROM posting_records QUALIFY row_number() OVER "
          "(PARTITION BY job_url ORDER BY scraped_at DESC, run_id DESC) = 1)")


def jobs_sql(decimal_salary: bool = True, missing_level: str = "Unknown") -> str:
    return cleaned_sql(LATEST, decimal_salary, missing_level)


def with_jobs(body: str, **kw) -> str:
    return f"WITH jobs AS ({jobs_sql(**kw)}) {body}"


def _unpivot(rows: list[str]) -> str:
    return " UNION ALL ".join(rows)


FIVE = ("SQL", "Python", "Excel", "Power BI", "Tableau")


def _skill_means(skills, rounded: bool, zero: bool = False) -> str:
    sal = "coalesce(salary_lpa_min, 0)" if zero else "salary_lpa_min"
    mean = _mean2 if rounded else _mean
    return _unpivot([f"SELECT {_q(s)} AS skill, {mean(f'CASE WHEN {FLAG_OF[s]} = 1 THEN {sal} END')} AS avg_salary "
                     f"FROM jobs" for s in skills])


def _demand_rows(skills) -> str:
    return _unpivot([f"SELECT {_q(s)} AS skill, CAST(coalesce(sum({FLAG_OF[s]}), 0) AS BIGINT) AS demand FROM jobs"
                     for s in skills])


def _group_case() -> str:
    return ("CASE WHEN sql = 1 AND python = 1 THEN 'SQL + Python' WHEN sql = 1 THEN 'SQL only' "
            "WHEN python = 1 THEN 'Python only' ELSE 'Other' END")


def all_queries() -> dict[str, str]:
    jobs_cols = ("job_url, run_id, scraped_at, job_title, company, location, experience, salary, posted_time, "
                 "applicants, job_description, key_skills, location_clean, experience_min, experience_level, "
                 "salary_lpa_min, skill_list, is_data_role, " + ", ".join(c for _, c, _, _ in config.TAXONOMY)
                 + ", core_tools_score, bi_tools_score, advanced_score, cloud_score")
    q: dict[str, str] = {}
    q["jobs_build"] = with_jobs(f"SELECT {jobs_cols} FROM jobs")
    q["jobs_build_reference"] = with_jobs(f"SELECT {jobs_cols} FROM jobs", decimal_salary=False, missing_level="Senior")
    q["total_jobs"] = with_jobs("SELECT CAST(count(*) AS BIGINT) AS total_jobs FROM jobs")
    q["jobs_by_level"] = with_jobs("SELECT experience_level, CAST(count(*) AS BIGINT) AS jobs FROM jobs "
                                   "GROUP BY 1 ORDER BY jobs DESC, experience_level")
    q["skill_demand_wide"] = with_jobs(
        "SELECT " + ", ".join(f"CAST(coalesce(sum({FLAG_OF[s]}), 0) AS BIGINT) AS {n}" for s, n in zip(
            FIVE, ("sql_demand", "python_demand", "excel_demand", "powerbi_demand", "tableau_demand"))) + " FROM jobs")
    q["salary_by_skill"] = with_jobs(_skill_means(("SQL", "Python", "Power BI"), False))
    q["salary_by_skill_rounded"] = with_jobs(_skill_means(("SQL", "Python", "Power BI"), True))
    q["skill_salary_view"] = with_jobs(_skill_means(("SQL", "Python", "Power BI", "Tableau"), False))
    q["core_score_counts"] = with_jobs("SELECT core_tools_score, CAST(count(*) AS BIGINT) AS jobs FROM jobs "
                                       "GROUP BY 1 ORDER BY 1 DESC")
    q["salary_by_advanced_score"] = with_jobs(f"SELECT advanced_score, {_mean('salary_lpa_min')} AS avg_salary "
                                              "FROM jobs GROUP BY 1 ORDER BY 1 DESC")
    q["avg_salary"] = with_jobs(f"SELECT {_mean2('salary_lpa_min')} AS avg_salary FROM jobs")
    q["core_demand_pct"] = with_jobs("SELECT " + ", ".join(
        f"{_pct(f'coalesce(sum({c}), 0)', 'count(*)')} AS {c}_demand" for c in ("sql", "python", "excel")) + " FROM jobs")
    q["skill_demand_ranked"] = with_jobs(f"SELECT * FROM ({_demand_rows(FIVE)}) ORDER BY demand DESC, skill")
    q["bi_demand"] = with_jobs(f"SELECT * FROM ({_demand_rows(('Power BI', 'Tableau'))}) ORDER BY skill")
    q["salary_by_level"] = with_jobs(f"SELECT experience_level, {_mean2('salary_lpa_min')} AS avg_salary FROM jobs GROUP BY 1")
    q["salary_by_level_reference"] = with_jobs(
        f"SELECT experience_level, {_mean2('coalesce(salary_lpa_min, 0)')} AS avg_salary FROM jobs GROUP BY 1",
        missing_level="Senior")
    q["ml_cloud_demand"] = with_jobs("SELECT CAST(coalesce(sum(machine_learning), 0) AS BIGINT) AS ml_jobs, "
                                     "CAST(coalesce(sum(aws), 0) AS BIGINT) AS aws_jobs, "
                                     "CAST(coalesce(sum(azure), 0) AS BIGINT) AS azure_jobs FROM jobs")
    q["combo_score_counts"] = with_jobs("SELECT CAST(sql + python + power_bi AS INTEGER) AS combo_score, "
                                        "CAST(count(*) AS BIGINT) AS jobs FROM jobs GROUP BY 1 ORDER BY 1 DESC")
    q["salary_by_skill_group"] = with_jobs(f"SELECT {_group_case()} AS skill_group, {_mean('salary_lpa_min')} "
                                           "AS avg_salary FROM jobs GROUP BY 1")
    q["salary_by_skill_group_reference"] = with_jobs(
        f"SELECT {_group_case()} AS skill_group, {_mean('coalesce(salary_lpa_min, 0)')} AS avg_salary "
        "FROM jobs GROUP BY 1", decimal_salary=False, missing_level="Senior")
    q["dashboard_kpis"] = with_jobs("SELECT CAST(count(*) AS BIGINT) AS job_count, "
                                    "quantile_cont(CAST(salary_lpa_min AS DOUBLE), 0.5) AS median_salary FROM jobs")
    senior = _unpivot([f"SELECT {_q(s)} AS skill, CAST(coalesce(sum({FLAG_OF[s]}), 0) AS BIGINT) AS demand, "
                       f"{_pct(f'coalesce(sum({FLAG_OF[s]}), 0)', 'count(*)')} AS pct FROM jobs "
                       "WHERE experience_level = 'Senior'" for s in SKILL_NAMES])
    q["senior_skill_demand"] = with_jobs(f"SELECT * FROM ({senior}) ORDER BY demand DESC, skill")
    by_level = _unpivot([f"SELECT experience_level, {_q(s)} AS skill, CAST(sum({FLAG_OF[s]}) AS BIGINT) AS demand, "
                         f"{_pct(f'sum({FLAG_OF[s]})', 'count(*)')} AS pct FROM jobs GROUP BY 1" for s in SKILL_NAMES])
    q["skill_demand_by_level"] = with_jobs(by_level)
    q["location_counts"] = with_jobs("SELECT location_clean, CAST(count(*) AS BIGINT) AS jobs FROM jobs "
                                     "WHERE location_clean IS NOT NULL GROUP BY 1 ORDER BY jobs DESC, location_clean")
    q["level_distribution"] = with_jobs(_unpivot([
        f"SELECT {i + 1} AS level_order, {_q(lv)} AS experience_level, "
        f"CAST(count(*) FILTER (WHERE experience_level = {_q(lv)}) AS BIGINT) AS jobs FROM jobs"
        for i, lv in enumerate(("Entry", "Mid", "Senior"))]))
    pct_rows = _unpivot([f"SELECT {_q(s)} AS skill, {_pct(f'coalesce(sum({FLAG_OF[s]}), 0)', 'count(*)')} AS pct "
                         "FROM jobs" for s in FIVE])
    q["skill_demand_pct"] = with_jobs(f"SELECT * FROM ({pct_rows}) ORDER BY pct, skill")
    q["salary_by_location_level"] = with_jobs(
        f"SELECT location_clean, experience_level, CAST(count(*) AS BIGINT) AS jobs, "
        f"CAST(count(salary_lpa_min) AS BIGINT) AS salaried, {_mean('salary_lpa_min')} AS avg_salary "
        "FROM jobs GROUP BY 1, 2")
    q["skill_token_counts"] = with_jobs(
        "SELECT skill, CAST(count(*) AS BIGINT) AS postings, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM jobs) "
        "AS share FROM (SELECT unnest(skill_list) AS skill FROM jobs) GROUP BY 1")
    pairs = []
    for i, a in enumerate(SKILL_NAMES):
        for b in SKILL_NAMES[i + 1:]:
            cond = f"{FLAG_OF[a]} = 1 AND {FLAG_OF[b]} = 1"
            pairs.append(f"SELECT {_q(a)} AS skill_a, {_q(b)} AS skill_b, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) "
                         f"AS jobs, {_mean(f'CASE WHEN {cond} THEN salary_lpa_min END')} AS avg_salary FROM jobs")
    q["skill_pair_counts"] = with_jobs(_unpivot(pairs))
    each = _unpivot([
        f"SELECT {_q(s)} AS skill, CAST(count(*) FILTER (WHERE {FLAG_OF[s]} = 1) AS BIGINT) AS jobs, "
        f"CAST(count(CASE WHEN {FLAG_OF[s]} = 1 THEN salary_lpa_min END) AS BIGINT) AS salaried, "
        f"{_mean(f'CASE WHEN {FLAG_OF[s]} = 1 THEN salary_lpa_min END')} AS avg_salary, "
        f"quantile_cont(CAST(CASE WHEN {FLAG_OF[s]} = 1 THEN salary_lpa_min END AS DOUBLE), 0.5) AS median_salary "
        "FROM jobs" for s in SKILL_NAMES])
    q["salary_by_each_skill"] = with_jobs(each)
    profile = ("coalesce(NULLIF(concat_ws('+', " + ", ".join(
        f"CASE WHEN {sc} > 0 THEN {_q(name)} END" for sc, name, _ in config.SCORES) + "), ''), 'none')")
    q["salary_by_layer_profile"] = with_jobs(
        f"SELECT {profile} AS profile, CAST(count(*) AS BIGINT) AS jobs, CAST(count(salary_lpa_min) AS BIGINT) "
        f"AS salaried, {_mean('salary_lpa_min')} AS avg_salary FROM jobs GROUP BY 1")
    company = _strip("company")
    q["top_companies"] = with_jobs(
        f"SELECT company, postings, CAST(rank AS INTEGER) AS rank, salaried, avg_salary FROM ("
        f"SELECT company, postings, rank() OVER (ORDER BY postings DESC) AS rank, salaried, avg_salary FROM ("
        f"SELECT {company} AS company, CAST(count(*) AS BIGINT) AS postings, CAST(count(salary_lpa_min) AS BIGINT) "
        f"AS salaried, {_mean('salary_lpa_min')} AS avg_salary FROM jobs WHERE company IS NOT NULL AND "
        f"{company} <> '' GROUP BY 1)) WHERE rank <= 20")
    analytics = ("experience_level, salary_lpa_min, sql, python, excel, power_bi, tableau, machine_learning, "
                 "statistics, aws, azure, data_visualization, core_tools_score, bi_tools_score, advanced_score, cloud_score")
    q["job_analytics_view"] = with_jobs(f"SELECT {analytics} FROM jobs")
    q["preview"] = with_jobs(f"SELECT {jobs_cols}, (SELECT CAST(count(*) AS BIGINT) FROM jobs) AS total_rows, "
                             "33 AS total_columns FROM jobs ORDER BY job_url LIMIT 5")
    nulls = _unpivot([f"SELECT {_q(c)} AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) "
                      f"AS null_fraction FROM jobs HAVING count(*) > 0" for c in jobs_cols.split(", ")])
    q["null_profile"] = with_jobs(f"SELECT * FROM ({nulls}) ORDER BY null_fraction DESC, column_name")
    q.update(history_queries())
    q.update(text_queries())
    q.update(table_queries(q))
    q["view_jobs_by_level"] = q["jobs_by_level"]
    q["view_core_score_counts"] = with_jobs("SELECT core_tools_score, CAST(count(*) AS BIGINT) AS job_count "
                                            "FROM jobs GROUP BY 1 ORDER BY 1 DESC")
    q["top_skills"] = q["skill_demand_ranked"]
    q["core_score_distribution"] = with_jobs("SELECT core_tools_score, CAST(count(*) AS BIGINT) AS jobs "
                                             "FROM jobs GROUP BY 1 ORDER BY 1")
    return q


def history_queries() -> dict[str, str]:
    na = _in_list(config.NA_TOKENS)
    sal = f"{_strip(f'CASE WHEN salary IN ({na}) THEN NULL ELSE salary END')}"
    q = {}
    q["posting_lifecycle"] = (
        f"SELECT job_url, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, "
        f"CAST(count(DISTINCT run_id) AS BIGINT) AS runs_seen, CAST(count(*) AS BIGINT) AS records, "
        f"CAST(count(DISTINCT {sal}) AS BIGINT) AS salary_texts, count(DISTINCT {sal}) > 1 AS salary_changed "
        "FROM posting_records GROUP BY job_url")
    q["run_summary"] = (
        "WITH f AS (SELECT job_url, arg_min(run_id, (scraped_at, run_id)) AS run_id FROM posting_records GROUP BY 1), "
        "n AS (SELECT run_id, count(*) AS c FROM f GROUP BY 1) "
        "SELECT r.run_id, min(scraped_at) AS started_at, max(scraped_at) AS ended_at, CAST(count(*) AS BIGINT) AS records, "
        "CAST(count(DISTINCT job_url) AS BIGINT) AS postings, CAST(coalesce(any_value(n.c), 0) AS BIGINT) AS new_postings "
        "FROM posting_records r LEFT JOIN n USING (run_id) GROUP BY r.run_id")
    q["salary_changes"] = (
        f"WITH d AS (SELECT DISTINCT ON (job_url, run_id) job_url, run_id, scraped_at, {sal} AS s FROM posting_records), "
        "w AS (SELECT *, lag(s) OVER (PARTITION BY job_url ORDER BY scraped_at, run_id) AS old_salary, "
        "row_number() OVER (PARTITION BY job_url ORDER BY scraped_at, run_id) AS i FROM d) "
        "SELECT job_url, run_id, scraped_at, old_salary, s AS new_salary FROM w "
        "WHERE i > 1 AND old_salary IS DISTINCT FROM s")
    cols = ["job_title", "company", "location", "experience", "salary", "posted_time", "applicants",
            "job_description", "key_skills"]
    q["run_null_profile"] = _unpivot([
        f"SELECT run_id, {_q(c)} AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({na})) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({na})) AS DOUBLE) / count(*) AS missing_fraction "
        "FROM posting_records GROUP BY run_id" for c in cols])
    key = _strip(f"regexp_replace(lower(company), '{WS}+', ' ', 'g')")
    q["company_name_variants"] = (
        f"WITH c AS (SELECT company FROM posting_records WHERE company IS NOT NULL AND company NOT IN ({na})), "
        f"s AS (SELECT {key} AS name_key, company, count(*) AS n FROM c GROUP BY 1, 2) "
        "SELECT name_key, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS records, "
        "arg_min(company, (-n, company)) AS top_spelling FROM s GROUP BY 1 HAVING count(*) >= 2")
    flags_src = cleaned_sql("posting_records")
    monthly = _unpivot([
        f"SELECT month, {_q(s)} AS skill, CAST(count(*) AS BIGINT) AS postings, CAST(sum({FLAG_OF[s]}) AS BIGINT) AS demand, "
        f"{_pct(f'sum({FLAG_OF[s]})', 'count(*)')} AS pct FROM p GROUP BY month" for s in SKILL_NAMES])
    q["monthly_skill_demand"] = (
        f"WITH c AS ({flags_src}), p AS (SELECT CAST(date_trunc('month', scraped_at AT TIME ZONE 'UTC') AS DATE) AS month, "
        "job_url, " + ", ".join(f"max({c}) AS {c}" for _, c, _, _ in config.TAXONOMY)
        + " FROM c GROUP BY 1, 2) " + monthly)
    q["crawl_frontier"] = (
        "WITH c AS (SELECT spec_id, role, base_url, max_pages, unnest(cities) AS city, "
        "unnest(range(0, len(cities))) AS city_rank FROM search_specs), "
        "p AS (SELECT *, unnest(range(1, max_pages + 1)) AS page_no FROM c) "
        "SELECT spec_id, CAST(city_rank AS INTEGER) AS city_rank, CAST(page_no AS INTEGER) AS page_no, city, "
        "regexp_replace(base_url, '/$', '') || '/' || replace(role, ' ', '-') || '-jobs-in-' || "
        "coalesce(CASE lower(city) " + " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in config.CITY_SLUGS.items())
        + " END, lower(city)) || CASE WHEN page_no > 1 THEN '-' || page_no || '?page=' || page_no ELSE '' END AS url FROM p")
    return q


def text_queries() -> dict[str, str]:
    """Description cleaning and validity, histogram and box statistics."""
    lines = (f"list_transform(regexp_split_to_array(regexp_split_to_array(job_description, "
             f"'(?i)key skills|preferred keyskills')[1], '\\n'), lambda l: {_strip('l')})")
    keep = (f"lambda l: l <> '' AND NOT {_any_contains('lower(l)', config.DESCRIPTION_METADATA_PHRASES)} "
            f"AND length(l) >= 20 AND regexp_matches(l, '[\\p{{L}}\\p{{N}}]') "
            f"AND lower(l) NOT IN ({_in_list(config.DESCRIPTION_NAVIGATION_LINES)})")
    joined = _strip(f"regexp_replace(array_to_string(list_filter({lines}, {keep}), ' '), '{WS}+', ' ', 'g')")
    q = {}
    q["description_clean"] = with_jobs(
        f"SELECT job_url, CASE WHEN length(x) > 150 THEN x END AS description FROM (SELECT job_url, {joined} AS x FROM jobs)")
    words = f"len(list_filter(regexp_split_to_array(job_description, '{WS}+'), lambda w: w <> ''))"
    q["valid_description"] = with_jobs(
        f"SELECT job_url, coalesce(NOT {_any_contains('lower(job_description)', config.DESCRIPTION_BLOCK_NOISE)} "
        f"AND regexp_matches(job_description, '[\\p{{L}}\\p{{N}}]') AND {words} >= 5 "
        f"AND length(job_description) >= 50, false) AS is_valid FROM jobs")
    q["salary_histogram"] = with_jobs(
        "SELECT CAST(bin AS INTEGER) AS bin, (20 * lo + (bin - 1) * (hi - lo)) / 2000.0 AS bin_start, "
        "(20 * lo + bin * (hi - lo)) / 2000.0 AS bin_end, CAST(coalesce(c, 0) AS BIGINT) AS jobs FROM ("
        "WITH v AS (SELECT CAST(round(salary_lpa_min * 100) AS BIGINT) AS v FROM jobs WHERE salary_lpa_min IS NOT NULL), "
        "b AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v), "
        "bb AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 50 ELSE lo0 END AS lo, "
        "CASE WHEN lo0 = hi0 THEN hi0 + 50 ELSE hi0 END AS hi FROM b WHERE lo0 IS NOT NULL), "
        "binned AS (SELECT least(20, 1 + (20 * (v - lo)) // (hi - lo)) AS bin, count(*) AS c FROM v, bb GROUP BY 1), "
        "edges AS (SELECT unnest(range(1, 21)) AS bin, lo, hi FROM bb) "
        "SELECT edges.bin, lo, hi, c FROM edges LEFT JOIN binned ON edges.bin = binned.bin) ORDER BY bin")
    for name, key in (("salary_box_by_core", "core_tools_score"), ("salary_box_by_advanced", "advanced_score")):
        q[name] = with_jobs(
            f"SELECT * FROM (WITH v AS (SELECT {key} AS k, CAST(salary_lpa_min AS DOUBLE) AS v FROM jobs "
            "WHERE salary_lpa_min IS NOT NULL), "
            "q AS (SELECT k, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, "
            "quantile_cont(v, 0.75) AS q3 FROM v GROUP BY k), "
            "w AS (SELECT q.k, any_value(n) AS n, any_value(q1) AS q1, any_value(med) AS med, any_value(q3) AS q3, "
            "least(min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)), any_value(q.q1)) AS wl, "
            "greatest(max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)), any_value(q.q3)) AS wh "
            "FROM v JOIN q ON v.k = q.k GROUP BY q.k) "
            f"SELECT w.k AS {key}, CAST(n AS BIGINT) AS n, q1, med AS median, q3, wl AS whisker_low, wh AS whisker_high, "
            "coalesce((SELECT list_sort(list(v.v)) FROM v WHERE v.k = w.k AND (v.v < w.wl OR v.v > w.wh)), []) "
            "AS outliers FROM w)")
    return q


def table_queries(base: dict[str, str]) -> dict[str, str]:
    """Jobs whose final table the batch SQL defines: loads, merges, streams and the CSV stage."""
    q = {name: base["jobs_build"] for name in ("jobs_table_load", "jobs_upsert_runs", "jobs_stream_upsert")}
    q["skill_demand_stream"] = base["skill_demand_ranked"]
    prefix, body = base["jobs_build"].rsplit("SELECT ", 1)
    cols = body.split(" FROM jobs")[0].split(", ")

    def as_text(c):
        if c == "scraped_at":
            return "strftime(scraped_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"
        if c == "skill_list":
            return "array_to_string(skill_list, ', ')"
        return f"CAST({c} AS VARCHAR)"
    q["jobs_text_staging"] = prefix + "SELECT " + ", ".join(
        f"coalesce({as_text(c)}, '') AS {c}" for c in cols) + " FROM jobs"
    text = ("job_url", "job_title", "company", "location", "experience", "salary", "posted_time", "applicants",
            "job_description", "key_skills", "location_clean", "experience_level")
    cols = base["jobs_build"].rsplit("SELECT ", 1)[1].split(" FROM jobs")[0].split(", ")
    staged = ", ".join(f"NULLIF({c}, '') AS {c}" if c in text else c for c in cols)
    q["csv_stage_write"] = base["jobs_build"].rsplit("SELECT ", 1)[0] + f"SELECT {staged} FROM jobs"
    q["detail_fetch_latest_stream"] = (
        "SELECT run_id, job_url, m.i AS fetch_id, m.t AS fetched_at, m.s AS status, fetches, first_fetched_at FROM ("
        "SELECT run_id, job_url, max({'t': fetched_at, 'i': fetch_id, 's': status}) FILTER (WHERE html IS NOT NULL) AS m, "
        "CAST(count(*) AS BIGINT) AS fetches, min(fetched_at) AS first_fetched_at FROM detail_pages GROUP BY 1, 2) "
        "WHERE m IS NOT NULL")
    q["fetch_outcomes_hourly_stream"] = (
        "SELECT date_trunc('hour', fetched_at) AS hour_start, CASE WHEN html IS NULL THEN 'failed' "
        "WHEN status = 200 THEN 'ok' ELSE 'gone' END AS outcome, CAST(count(*) AS BIGINT) AS fetches, "
        "CAST(count(*) FILTER (WHERE stored_at > fetched_at + INTERVAL 1 HOUR) AS BIGINT) AS late_fetches "
        "FROM detail_pages GROUP BY 1, 2")
    return q
