"""Streaming jobs: same results as the batch statements, and a stop and restart loses nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from loanlens.plans import streams
from loanlens.sources.tables import LOAN_UPDATES_SCHEMA
from loanlens.streaming import jobs
from loanlens.streaming.feed import StreamWorkspace, update_stream
from tests.helpers import assert_frames_match


def _feed_folder(src_dir: str, pieces: int) -> tuple[str, list[str]]:
    """Split the feed into ``pieces`` files in arrival order, in a fresh folder."""
    table = pq.read_table(os.path.join(src_dir, "loan_updates.parquet"))
    root = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    staged = os.path.join(root, "staged")
    os.makedirs(staged)
    step = -(-table.num_rows // pieces)
    names = []
    for i in range(pieces):
        name = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    data_dir = os.path.join(root, "data")
    os.makedirs(os.path.join(data_dir, "loan_updates.parquet"))
    return data_dir, names


def _deliver(data_dir: str, files: list[str]) -> None:
    for f in files:
        os.rename(f, os.path.join(data_dir, "loan_updates.parquet", os.path.basename(f)))


@pytest.mark.parametrize(
    "job",
    ["loan_status_stream", "status_count_stream", "delinquency_alert_stream"],
)
def test_restart_gives_batch_result(spark, job):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    data_dir, files = _feed_folder(src, 4)
    ws = StreamWorkspace.fresh(spark, job, root=tempfile.mkdtemp(prefix="ws-", dir="/tmp"))
    _deliver(data_dir, files[:2])
    getattr(streams, job)(spark, data_dir, workspace=ws)
    _deliver(data_dir, files[2:])
    result = getattr(streams, job)(spark, data_dir, workspace=StreamWorkspace(spark, ws.name, root=ws.root.rsplit("/loanlens-streams/", 1)[0]))
    assert_frames_match(result, getattr(streams, f"{job.upper()}_SQL"), src)


def test_active_loans_sketch_after_restart(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    data_dir, files = _feed_folder(src, 3)
    root = tempfile.mkdtemp(prefix="ws-", dir="/tmp")
    ws = StreamWorkspace.fresh(spark, "active", root=root)
    _deliver(data_dir, files[:1])
    streams.approx_active_loans_stream(spark, data_dir, workspace=ws)
    _deliver(data_dir, files[1:])
    got = streams.approx_active_loans_stream(spark, data_dir, workspace=StreamWorkspace(spark, ws.name, root=root)).toPandas()
    t = pq.read_table(os.path.join(src, "loan_updates.parquet")).to_pandas()
    t = t.drop_duplicates("update_id")
    t["m"] = t.as_of.dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.to_timestamp()
    exact = t.groupby("m").agg(reports=("update_id", "nunique"), loans=("loan_id", "nunique"))
    got["m"] = got.report_month.astype("datetime64[ns]")
    merged = got.merge(exact, left_on="m", right_index=True)
    assert len(merged) == len(exact) == len(got)
    assert (merged.reports_x == merged.reports_y).all()
    assert (abs(merged.active_loans / merged.loans - 1) <= 0.02).all()


@pytest.fixture
def small_files(spark, tmp_path):
    """A feed of four files with one made-up report each, of one loan."""
    for k, status in enumerate(["Current", "Default", "Current", "Default"]):
        at = dt.datetime(2015, k + 1, 1)
        report = spark.createDataFrame([(k, 1, at, status, 1.0, at.date(), at)], LOAN_UPDATES_SCHEMA)
        report.coalesce(1).write.mode("append").parquet(f"{tmp_path}/loan_updates.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        "delinquency_alert_stream",
        "loan_status_stream",
        "approx_active_loans_stream",
        "status_count_stream",
    ],
)
def test_a_backlog_of_small_files_is_one_batch(spark, small_files, job):
    ws = StreamWorkspace.fresh(spark, job, root=small_files)
    assert getattr(streams, job)(spark, small_files, workspace=ws).count() > 0
    assert len(ws.committed_parts()) == 1


@pytest.mark.parametrize(
    ("job", "key"),
    [
        ("loan_status_stream", "loan_id"),
        ("approx_active_loans_stream", "report_month"),
        ("status_count_stream", "loan_id"),
    ],
)
def test_the_state_is_read_without_a_broadcast(spark, small_files, job, key):
    ws = StreamWorkspace.fresh(spark, job, root=small_files)
    getattr(streams, job)(spark, small_files, workspace=ws)
    latest = ws.read_latest([key])
    assert latest.count() > 0
    assert "Broadcast" not in latest._jdf.queryExecution().executedPlan().toString()


def test_a_full_batch_leaves_files_to_the_next(spark, small_files):
    ws = StreamWorkspace.fresh(spark, "alerts", root=small_files)
    alerts = jobs.delinquency_alerts(update_stream(spark, small_files, max_bytes_per_trigger=1), ws)
    assert sorted((r.update_id, r.prev_status) for r in alerts.collect()) == [(1, "Current"), (3, "Current")]
    assert len(ws.committed_parts()) == 4
