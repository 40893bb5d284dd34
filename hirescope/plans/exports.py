"""Jobs over CSV: exported detail-stage files in, the jobs table as a CSV stage folder out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.plans.warehouse import jobs
from hirescope.session import table, work_dir
from hirescope.sources import csv, warehouse


def _exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "csv_exports")


def csv_exports_scan(spark, source_dir):
    """Typed records of every exported file; malformed records go to table csv_export_rejects."""
    exports = _exports(spark, source_dir)
    warehouse.load_table(csv.export_rejects(exports), "csv_export_rejects")
    return csv.scan_exports(exports)


def csv_exports_to_jobs(spark, source_dir):
    """Jobs rows from the exported files, latest export winning, written to table `jobs`."""
    exports = _exports(spark, source_dir)
    warehouse.load_table(csv.export_rejects(exports), "csv_export_rejects")
    return warehouse.load_table(csv.jobs_from_exports(exports), "jobs")


def csv_stage_write(spark, source_dir, path: str | None = None):
    """Writes the jobs table as a CSV stage folder (overwriting it) and reads it back."""
    target = path or work_dir(spark, "stages", "jobs_csv")
    csv.write_csv_stage(jobs(spark, source_dir), target)
    return csv.read_csv_stage(spark, target)
