"""Tables that jobs write: named ones in the session's catalog, and scratch ones.

A job that cuts a long lineage writes a scratch table to the shared folder; a
lost executor then reads files again instead of recomputing from the extracts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


class LoanDatabase:
    """The tables of one database in Spark's catalog.

    Every write makes a new table and then points a view of the plain name at
    it. Readers thus see whole tables only, a job can write the next version of
    a table that it reads, and earlier versions stay until someone drops them.
    Few rows that change a large table are kept beside its version (``add``).
    Any session on the same catalog finds the tables by the database's name.
    """

    def __init__(self, spark: SparkSession, name: str | None = None):
        """Open database ``name``, or make a new one in the shared workspace."""
        self.spark = spark
        self.name = name or f"loanlens_{uuid.uuid4().hex[:12]}"
        if not spark.catalog.databaseExists(self.name):
            spark.sql(f"CREATE DATABASE {self.name} LOCATION '{workspace_root(spark)}/{self.name}'")

    def holds(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def read(self, table: str) -> DataFrame:
        """The latest version of ``table``."""
        return self.spark.table(f"{self.name}.{table}")

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return it as written."""
        version = f"{self.name}.{table}_{uuid.uuid4().hex[:12]}"
        df.write.format("parquet").saveAsTable(version)
        return self.define(table, f"SELECT * FROM {version}", version=version, additions=0)

    def add(self, rows: DataFrame, table: str, merged: Callable[[DataFrame, DataFrame, str, str], str]) -> DataFrame:
        """Add ``rows`` to ``table`` without writing its version anew; readers merge the two.

        ``merged`` gets the version, ``rows`` and the SQL names of the version
        and of everything added to it, and returns the query that readers see.
        Added rows carry the number of their addition, from 1, in ``_turn``.
        The next ``write`` of the table starts over with a version alone.
        """
        known = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}.{table}").collect())
        if "version" not in known:
            self.write(self.read(table), table)
            return self.add(rows, table, merged)
        version, turn = known["version"], int(known["additions"]) + 1
        rows.withColumn("_turn", F.lit(turn)).write.format("parquet").mode("append").saveAsTable(f"{version}_added")
        added = f"(SELECT * FROM {version}_added WHERE _turn <= {turn})"
        query = merged(self.spark.table(version), rows, version, added)
        return self.define(table, query, version=version, additions=turn)

    def define(self, table: str, query: str, **properties: object) -> DataFrame:
        """Let readers of ``table`` see the result of ``query``."""
        noted = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        noted = f"TBLPROPERTIES ({noted})" if noted else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{table} {noted} AS {query}")
        return self.read(table)


def materialize(df: DataFrame, name: str, compression: str = "snappy", partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared workspace and read it back.

    This cuts the lineage in one pass over the data. An eager reliable
    ``checkpoint()`` costs two: one job for its count and another that
    recomputes the data to write it.
    """
    spark = df.sparkSession
    target = f"{workspace_root(spark)}/loanlens-scratch/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(target)
