"""Catalog-table loads and text staging for a warehouse that stores every column as text."""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# When and where this process has loaded each table: only these folders may be removed again by it.
_OWN_LOADS: dict[str, list[tuple[float, str]]] = {}


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder. On a cluster all machines must share it; a mounted folder has a local path too."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def load_table(df: DataFrame, name: str = "jobs", location_root: str | None = None) -> DataFrame:
    """Full refresh of catalog table `name` from `df`; returns the table as read back.

    All rows are written in one job to a new folder first. Only after that write has succeeded does the
    table move to the new folder, in one step of the catalog, so a load that stops at any point leaves the
    old table or the new one. Only a table whose columns change is dropped and created anew. Earlier loads stay, as DataFrames may still read them; see
    `remove_old_loads`.
    """
    spark = df.sparkSession
    root = (location_root or f"{warehouse_dir(spark)}/{name}_loads").rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{root}/load_{stamp}_{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    if not spark.read.schema(df.schema).parquet(path).inputFiles():  # even an empty table has a file
        raise RuntimeError(f"the rows written to {path} are not there: set spark.sql.warehouse.dir to a folder that all machines share")
    columns = [(f.name, f.dataType) for f in df.schema.fields]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema.fields] == columns:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    _OWN_LOADS.setdefault(name, []).append((time.monotonic(), path))
    return spark.table(name)


def remove_old_loads(spark: SparkSession, name: str, older_than_seconds: float) -> None:
    """Removes loads of table `name` that this process made that long ago or earlier, but never the newest.

    Call it when no DataFrame read from those loads is in use any more.
    """
    loads = _OWN_LOADS.get(name, [])
    for made, path in loads[:-1]:
        if time.monotonic() - made >= older_than_seconds:
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            loads.remove((made, path))


def text_staging(df: DataFrame) -> DataFrame:
    """Every column as text and every missing value as ''.

    Integers are plain digits, decimals keep their scale, timestamps are ISO 8601 in UTC with
    microseconds and a 'Z', and string arrays are joined by ', ' (the warehouse's skill-list form).
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            text = c
        elif isinstance(field.dataType, T.ArrayType):
            text = F.array_join(c, ", ")
        elif isinstance(field.dataType, T.TimestampType):
            # Written in UTC whatever the session time zone, so the text does not depend on it.
            text = F.date_format(F.to_utc_timestamp(c, tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(field.name))
    return df.select(*cols)


def load_jdbc(df: DataFrame, url: str, table_name: str = "jobs", properties: dict | None = None,
              batch_size: int = 10000) -> None:
    """Full refresh of a table in an external database over JDBC, for a text-typed warehouse.

    Rows go through `text_staging` first (every column text, missing as ''), the table is dropped
    and recreated by Spark's overwrite, and each partition inserts in batches of `batch_size`.
    Connection details are parameters; nothing is read from the environment.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    text_staging(df).write.mode("overwrite").jdbc(url, table_name, properties=props)
