"""Salary models over the jobs table."""

from __future__ import annotations

from hirescope.operators import models
from hirescope.plans.warehouse import jobs


def salary_skill_premium(spark, source_dir):
    return models.skill_premium(jobs(spark, source_dir))


def salary_estimate(spark, source_dir):
    return models.salary_estimate(jobs(spark, source_dir))


def skill_premium_by_level(spark, source_dir):
    return models.skill_premium_by_level(jobs(spark, source_dir))
