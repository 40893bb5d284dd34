"""CSV at the edges: exported detail-stage files in, a stage folder of the jobs table out."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.functions import csv_records
from hirescope.functions.text import na_to_null
from hirescope.operators.cleaning import clean_postings, latest_per_posting
from hirescope.schemas import DETAIL_TEXT_COLUMNS, JOB_DETAILS_COLUMNS, JOBS, JOBS_COLUMNS

cloudpickle.register_pickle_by_value(csv_records)

_SPLIT = T.StructType([
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("row_no", T.IntegerType()), T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("reason", T.StringType())]))),
])


# A file can be large, so few at a time go to a Python worker: row batches instead of Arrow's.
split_csv = F.udf(csv_records.split_records, _SPLIT, useArrow=False).asNondeterministic()

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_records(exports: DataFrame) -> DataFrame:
    """Every data record of every exported file: export keys, row_no, the ten cells, reason."""
    split = exports.select("export_id", "run_id", "exported_at", split_csv(F.col("content")).alias("s"))
    recs = split.select("export_id", "run_id", "exported_at", F.col("s.header").alias("header"),
                        F.explode("s.records").alias("r"))
    cells = {}
    for pos, name in enumerate(JOB_DETAILS_COLUMNS):
        # Cells are found by header name, so a file with reordered columns still reads correctly.
        idx = F.coalesce(F.nullif(F.array_position(F.col("header"), F.lit(name)), F.lit(0)), F.lit(pos + 1))
        cells[name] = na_to_null(F.try_element_at(F.col("r.fields"), idx.cast("int")))
    return recs.select("export_id", "run_id", "exported_at", F.col("r.row_no").alias("row_no"),
                       *[v.alias(k) for k, v in cells.items()], F.col("r.reason").alias("reason"))


def scan_exports(exports: DataFrame) -> DataFrame:
    """Typed rows of the complete, well-formed records."""
    recs = export_records(exports)
    return recs.filter(F.col("reason").isNull()).select("export_id", "row_no", *JOB_DETAILS_COLUMNS)


def export_rejects(exports: DataFrame) -> DataFrame:
    """Quarantined records: cut off, with an unclosed quote or with the wrong number of fields."""
    return export_records(exports).filter(F.col("reason").isNotNull()).select("export_id", "row_no", "reason")


def jobs_from_exports(exports: DataFrame) -> DataFrame:
    """Jobs rows from exported files: one per posting URL, from the latest export's record."""
    recs = export_records(exports).filter(F.col("reason").isNull() & F.col("job_url").isNotNull())
    latest = latest_per_posting(recs.select("job_url", "run_id", F.col("exported_at").alias("scraped_at"),
                                            "export_id", "row_no", *DETAIL_TEXT_COLUMNS),
                                order=("scraped_at", "export_id", "row_no"))
    return clean_postings(latest).select(*JOBS_COLUMNS)


# ----- the jobs table as a CSV stage folder -----

_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT, "lineSep": "\n",
}
_STAGE_SCHEMA = T.StructType([
    f if f.name != "skill_list" else T.StructField("skill_list", T.StringType(), True) for f in JOBS.fields
])


def write_csv_stage(jobs: DataFrame, path: str) -> None:
    """Overwrites `path` with the jobs table as CSV: header, no index, NULL as an empty cell,
    quoting only where a cell needs it, skill_list as a JSON array."""
    out = jobs.select(*[F.to_json(F.col(c)).alias(c) if c == "skill_list" else F.col(c) for c in JOBS_COLUMNS])
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_stage(rows: DataFrame, path: str) -> None:
    """Writes rows without arrays as a new CSV stage folder, in the same form."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)


def read_csv_stage(spark: SparkSession, path: str) -> DataFrame:
    """Reads a CSV stage folder with the declared schema (never inferred)."""
    df = (spark.read.schema(_STAGE_SCHEMA).options(**_CSV_OPTIONS).option("multiLine", "true")
          .option("mode", "FAILFAST").csv(path))
    return df.withColumn("skill_list", F.from_json("skill_list", T.ArrayType(T.StringType())))


# The ten text columns of a detail-stage CSV file, in file order.
DETAILS_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in JOB_DETAILS_COLUMNS])


def read_details_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads detail-stage CSV files (header, RFC 4180 quoting, cells with commas, quotes and line
    breaks) with the declared schema; a cell that is empty or a pandas NA token becomes NULL.

    Multi-line cells make a file unsplittable, so each file is read by one task; many files are
    read in parallel. Rows of a cut-off file are not detected here: use `export_records` on file
    contents when records must be quarantined.
    """
    df = (spark.read.schema(DETAILS_CSV_SCHEMA).option("header", "true").option("multiLine", "true")
          .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false").option("mode", "PERMISSIVE").csv(path))
    return df.select(*[na_to_null(F.col(c)).alias(c) for c in JOB_DETAILS_COLUMNS])
