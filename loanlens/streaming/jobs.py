"""Streaming jobs over the servicing feed.

Each job reads ``loan_updates`` as a stream, checkpoints its progress and
writes micro-batch results through the exactly-once ``StreamWorkspace``
sink. The aggregating jobs keep their state in Spark's state store; the
alert job keeps each loan's reports in a bucketed table of its workspace.
Reports are deduplicated by ``update_id`` with no watermark: a report that
arrives months late is still counted, and a redelivered copy is counted
once however late it comes. The dedup state therefore grows with the number
of messages; on a cluster, run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import TROUBLED_STATUSES, canonical_status, nan_to_null, utc_month
from loanlens.operators.sequences import with_lag
from loanlens.operators.servicing import LATE_DAYS
from loanlens.streaming.feed import StreamWorkspace, is_directory

# Registers of the distinct-loan sketch: 2^16 gives about 0.4% standard error.
SKETCH_LG_K = 16


def _canonical(stream: DataFrame) -> DataFrame:
    return stream.withColumns(
        {"loan_status": canonical_status("loan_status"), "total_pymnt": nan_to_null("total_pymnt")}
    )


def _usable(stream: DataFrame) -> DataFrame:
    s = _canonical(stream)
    return s.filter(F.col("loan_status").isNotNull() & F.col("total_pymnt").isNotNull())


def latest_status(stream: DataFrame, ws: StreamWorkspace) -> DataFrame:
    """Keep each loan's latest usable report; returns the state table."""
    deduped = _usable(stream).dropDuplicates(["update_id"])
    row = F.struct("as_of", "received_at", "update_id", "loan_status", "total_pymnt", "last_pymnt_d")
    agg = deduped.groupBy("loan_id").agg(F.max(row).alias("_r"), F.count(F.lit(1)).alias("reports"))
    ws.run(agg, "update")
    latest = ws.read_latest(["loan_id"])
    if latest is None:
        return stream.sparkSession.createDataFrame(
            [], "loan_id bigint, loan_status string, total_pymnt double, last_pymnt_d date, as_of timestamp, reports bigint"
        )
    return latest.select(
        "loan_id",
        F.col("_r.loan_status").alias("loan_status"),
        F.col("_r.total_pymnt").alias("total_pymnt"),
        F.col("_r.last_pymnt_d").alias("last_pymnt_d"),
        F.col("_r.as_of").alias("as_of"),
        "reports",
    )


def status_counts(stream: DataFrame, ws: StreamWorkspace) -> DataFrame:
    """Distinct loans, reports and late reports per report month and status."""
    s = _canonical(stream).filter(F.col("loan_status").isNotNull()).dropDuplicates(["update_id"])
    late = F.col("received_at") > F.col("as_of") + F.expr(f"INTERVAL {LATE_DAYS * 24} HOURS")
    keyed = s.withColumns({"report_month": utc_month("as_of"), "_late": late})
    agg = keyed.groupBy("report_month", "loan_status", "loan_id").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("_late").alias("late_reports")
    )
    ws.run(agg, "update")
    cells = ws.read_latest(["report_month", "loan_status", "loan_id"])
    if cells is None:
        return stream.sparkSession.createDataFrame(
            [], "report_month date, loan_status string, loans bigint, reports bigint, late_reports bigint"
        )
    return cells.groupBy("report_month", "loan_status").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("reports").alias("reports"),
        F.sum("late_reports").alias("late_reports"),
    )


def active_loans(stream: DataFrame, ws: StreamWorkspace, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact distinct reports and a sketch estimate of distinct loans per report month."""
    s = stream.dropDuplicates(["update_id"]).withColumn("report_month", utc_month("as_of"))
    agg = s.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("reports"), F.hll_sketch_agg("loan_id", lg_k).alias("sketch")
    )
    ws.run(agg, "update")
    months = ws.read_latest(["report_month"])
    if months is None:
        return stream.sparkSession.createDataFrame([], "report_month date, reports bigint, active_loans double")
    return months.select(
        "report_month", "reports", F.hll_sketch_estimate("sketch").cast("double").alias("active_loans")
    )


# Buckets of the per-loan report state; a batch reads only the buckets it touches.
STATE_BUCKETS = 64


def judge_alerts(reports: DataFrame) -> DataFrame:
    """Reports whose status is troubled while the previous report's is not (or is absent)."""
    troubled = F.col("loan_status").isin(TROUBLED_STATUSES)
    judged = with_lag(reports, "loan_id", "as_of", ["as_of", "received_at", "update_id"], ["loan_status"]).withColumnRenamed(
        "prev_loan_status", "prev_status"
    )
    return judged.filter(troubled & (F.col("prev_status").isNull() | ~F.col("prev_status").isin(TROUBLED_STATUSES)))


def delinquency_alerts(stream: DataFrame, ws: StreamWorkspace, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Alerts for reports entering a troubled status, judged in report order.

    The per-loan state is the loan's distinct usable reports, kept in a
    table of the workspace partitioned by a hash bucket of the loan id.
    Each micro-batch reads the stored reports of the loans it touches (only
    their buckets are scanned), re-judges those loans in report order and
    writes their full alert lists, plus a marker row per loan, tagged with
    the batch id. A late report that lands between two others therefore
    replaces the loan's earlier alerts. Replaying a batch after a restart
    appends reports that deduplicate by ``update_id`` and rewrites the same
    alert lists, so nothing is lost or repeated.
    """
    spark = stream.sparkSession
    state_path = f"{ws.root}/reports"
    cols = ["loan_id", "update_id", "as_of", "received_at", "loan_status"]
    feed = _usable(stream).select(*cols)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["update_id"]).withColumn(
            "bucket", F.pmod(F.xxhash64("loan_id"), F.lit(buckets)).cast("int")
        ).persist()
        try:
            touched_buckets = [r.bucket for r in new.select("bucket").distinct().collect()]
            if not touched_buckets:
                return
            touched = new.select("loan_id").distinct()
            merged = new
            if is_directory(spark, state_path):
                stored = (
                    spark.read.parquet(state_path)
                    .filter(F.col("bucket").isin(touched_buckets))
                    .join(touched, "loan_id", "left_semi")
                )
                merged = stored.unionByName(new).dropDuplicates(["update_id"])
            alerts = judge_alerts(merged).select(*cols[:3], "loan_status", "prev_status")
            markers = touched.select(
                "loan_id",
                F.lit(None).cast("long").alias("update_id"),
                F.lit(None).cast("timestamp").alias("as_of"),
                F.lit(None).cast("string").alias("loan_status"),
                F.lit(None).cast("string").alias("prev_status"),
            )
            ws.write_batch(alerts.unionByName(markers), batch_id)
            new.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(state_path)
        finally:
            new.unpersist()

    query = (
        feed.writeStream.outputMode("append")
        .option("checkpointLocation", ws.checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    latest = ws.read_latest(["loan_id"])
    if latest is None:
        return spark.createDataFrame(
            [], "update_id bigint, loan_id bigint, as_of timestamp, loan_status string, prev_status string"
        )
    return latest.filter(F.col("update_id").isNotNull()).select(
        "update_id", "loan_id", "as_of", "loan_status", "prev_status"
    )
