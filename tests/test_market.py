"""Market jobs compared with DuckDB running their reference SQL, and description skills with a search of every text."""

from __future__ import annotations

import os

import pytest

from row_checks import assert_same_rows
from hirescope.operators.market import description_skills
from hirescope.plans import market, warehouse
from test_reference_sql import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(market.reference_queries()))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.normpath(os.path.join(data_root, folder))
    expected = duck(path).execute(market.reference_queries()[name]).fetchall()
    found = getattr(market, name)(spark, path).collect()
    assert expected
    assert_same_rows([tuple(r) for r in found], expected)


def named(text: str, skill: str) -> bool:
    """Whether some place in the text holds the skill with no letter or digit on either side."""
    at = text.find(skill)
    while at >= 0:
        before, after = text[at - 1 : at] if at else "", text[at + len(skill) : at + len(skill) + 1]
        if not before.isalnum() and not after.isalnum():
            return True
        at = text.find(skill, at + 1)
    return False


def search(rows):
    vocabulary = {s for r in rows for s in r.skill_list}
    return {(r.job_url, s, s in r.skill_list) for r in rows for s in vocabulary if r.job_description and named(r.job_description.lower(), s)}


def test_description_skills(spark, data_root):
    jobs = warehouse.jobs(spark, f"{data_root}/sf0.001").select("job_url", "job_description", "skill_list").collect()
    found = [tuple(r) for r in market.description_skills(spark, f"{data_root}/sf0.001").collect()]
    assert set(found) == search(jobs) and len(found) == len(set(found)) > 0
    # Postings made up for the test: signs, overlaps and neighbouring letters.
    made_up = spark.createDataFrame([
        ("a", "SQL & Excel, MySQL; c++ and data analysis", ["sql", "c++", "++"]), ("b", "xa a a, data", ["a a", "data", "data analysis"]),
        ("c", None, ["excel"]), ("d", "", []), ("e", "\u00e9sql back\\Eslash ++", ["back\\eslash"])],
        "job_url string, job_description string, skill_list array<string>")
    found = [tuple(r) for r in description_skills(made_up).collect()]
    assert set(found) == search(made_up.collect()) and len(found) == len(set(found))
