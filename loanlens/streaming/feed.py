"""Streaming building blocks: the feed source and an exactly-once table sink.

The sink writes every micro-batch into its own folder of the stream's
table, tagged with the batch id, and never touches folders already written.
Readers take, per key, the rows of the greatest batch id. A batch that is
replayed after a restart writes the same rows under the same batch id, so
the result is unchanged; a folder whose write never committed (no
``_SUCCESS`` marker) is ignored. Together with the query's checkpoint this
gives exactly-once results without deleting anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.sources.store import workspace_root
from loanlens.sources.tables import LOAN_UPDATES_SCHEMA, table_path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def update_stream(spark: SparkSession, data_dir: str, max_bytes_per_trigger: int = 4 * 1024**3) -> DataFrame:
    """The servicing feed as a stream, files taken in arrival order.

    ``loan_updates`` may be a folder of Parquet files (a live feed) or a
    single Parquet file in ``data_dir``. A micro-batch takes the files that
    wait, up to ``max_bytes_per_trigger`` and one file at least. Each batch
    loads and commits the state of every partition, so a backlog of many small
    files costs as much as one file of their size.
    """
    path = table_path(data_dir, "loan_updates")
    reader = (
        spark.readStream.schema(LOAN_UPDATES_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("latestFirst", False)
    )
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "loan_updates.parquet").parquet(data_dir.rstrip("/"))


class StreamWorkspace:
    """Checkpoint and output table of one streaming job, in the shared folder.

    Restarting with the same ``name`` (and root) resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.name = name
        base = (root or workspace_root(spark)).rstrip("/")
        self.root = f"{base}/loanlens-streams/{name}"
        self.checkpoint = f"{self.root}/checkpoint"
        self.table = f"{self.root}/table"

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, root: str | None = None) -> StreamWorkspace:
        return cls(spark, f"{job}-{uuid.uuid4().hex[:12]}", root)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: the batch's rows go to a new folder tagged with ``batch_id``."""
        target = f"{self.table}/batch-{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)

    def committed_parts(self) -> list[str]:
        fs, p = _hadoop_fs(self.spark, self.table)
        if not fs.exists(p):
            return []
        parts = []
        for status in fs.listStatus(p):
            path = status.getPath()
            if status.isDirectory() and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                parts.append(path.toString())
        return sorted(parts)

    def read_rows(self) -> DataFrame | None:
        parts = self.committed_parts()
        if not parts:
            return None
        return self.spark.read.parquet(*parts)

    def read_latest(self, keys: Sequence[str]) -> DataFrame | None:
        """Per key, the rows written by the greatest batch id (all of that batch's rows).

        A window finds them where the rows lie. A join with the keys' last batches
        would send those to the driver whenever Spark broadcasts them.
        """
        rows = self.read_rows()
        if rows is None:
            return None
        last = F.max("_batch").over(Window.partitionBy(*keys))
        return rows.withColumn("_last", last).filter("_batch = _last").drop("_last").dropDuplicates().drop("_batch")

    def run(self, frame: DataFrame, output_mode: str = "update") -> None:
        """Process everything available now, then stop (restartable from the checkpoint)."""
        query = (
            frame.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.write_batch)
            .trigger(availableNow=True)
            .queryName(self.name.replace("-", "_"))
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
