"""Streaming plumbing: file-stream sources, idempotent per-batch change logs and run-to-end.

A stateful query in update mode emits, per micro-batch, the keys whose value changed. Each batch is
written to its own `batch=N` folder with overwrite, so a batch replayed after a restart replaces its
earlier attempt instead of adding to it; together with the query checkpoint (offsets and state
store) this makes the sink exactly-once. The current table is the newest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import schemas
from hirescope.session import source_state_dir


def stream_of(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table `name` of `source_dir` read as a file stream, oldest files first.

    The table may be one file, several files whose names begin with its name, or a folder of files.
    """
    reader = spark.readStream.schema(schemas.SOURCES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def state_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Checkpoint and sink folder of a streaming job over one source, below the shared root."""
    return source_state_dir(spark, f"stream-{job}", source_dir)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class ChangeLog:
    """Versions of keyed rows, one folder per micro-batch.

    Every `FOLD` batches the newest versions are also written as one table, from which later readers start, so
    reading costs what the table and the last few batches hold, however long the stream has run.
    """

    FOLD = 20

    def __init__(self, path: str, schema: T.StructType, keys: list[str]):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        if (batch_id + 1) % self.FOLD == 0:
            folded = self.current(batch.sparkSession, before=batch_id)
            folded.write.mode("overwrite").parquet(f"{self.path}-folded/{batch_id}")

    def _last_fold(self, spark: SparkSession, before: int | None) -> int:
        """Number of the last batch (below `before`) with a complete folded table; -1 if there is none."""
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}-folded/*/_SUCCESS")
        found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
        batches = [int(status.getPath().getParent().getName()) for status in found]
        return max((b for b in batches if before is None or b < before), default=-1)

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest version of every key; `before` leaves out tables folded at that batch or later."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        fold, columns = self._last_fold(spark, before), self.schema.fieldNames()
        batch = F.col("batch").cast("long")
        versions = spark.read.schema(self.schema).parquet(self.path).filter(batch > fold).select(*columns, batch.alias("batch"))
        if fold >= 0:
            folded = spark.read.schema(self.schema).parquet(f"{self.path}-folded/{fold}")
            versions = versions.union(folded.select(*columns, F.lit(fold).cast("long")))
        newest = Window.partitionBy(*self.keys).orderBy(F.col("batch").desc())
        return versions.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1).select(*columns)


def run_available(stream_writer, checkpoint: str) -> None:
    """Processes everything available now, then stops; a later run resumes from the checkpoint."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
