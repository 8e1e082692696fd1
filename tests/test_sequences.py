"""Split per-key sequence windows give what a plain per-key window gives.

The table has one hot key holding most rows across many months, several
rows in one month, keys with a single row, null values and keys whose
months leave gaps.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators.sequences import with_lag, with_prior_max

ORDER = ["month", "arrived", "uid"]


@pytest.fixture(scope="module")
def seq(spark):
    rnd = random.Random(7)
    rows = []
    uid = 0
    for key, n in [(1, 400), (2, 5), (3, 1), (4, 30)]:
        for _ in range(n):
            uid += 1
            month = dt.date(2015 + rnd.randrange(4), rnd.randrange(1, 13), 1)
            arrived = dt.datetime(2019, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * 400))
            status = rnd.choice(["Current", "Late", None])
            amount = None if rnd.random() < 0.1 else float(rnd.randrange(0, 5))
            rows.append((key, month, arrived, uid, status, amount))
    df = spark.createDataFrame(rows, "k long, month date, arrived timestamp, uid long, status string, amount double")
    return df.repartition(5)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_lag_matches_plain_window(seq):
    w = Window.partitionBy("k").orderBy(*ORDER)
    plain = seq.withColumns({"prev_status": F.lag("status").over(w), "prev_amount": F.lag("amount").over(w)})
    split = with_lag(seq, "k", "month", ORDER, ["status", "amount"])
    cols = ["uid", "prev_status", "prev_amount"]
    assert _rows(split, cols) == _rows(plain, cols)
    assert split.count() == seq.count()


def test_prior_max_matches_plain_window(seq):
    order = F.unix_micros("arrived")
    w = Window.partitionBy("k").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    plain = seq.withColumn("prior", F.max("month").over(w))
    split = with_prior_max(seq, "k", F.trunc("arrived", "month"), order, "month", "prior")
    assert _rows(split, ["uid", "prior"]) == _rows(plain, ["uid", "prior"])


def test_equal_order_values_are_not_prior(spark):
    t = dt.datetime(2019, 3, 5)
    df = spark.createDataFrame(
        [(1, t, dt.date(2019, 2, 1), 1), (1, t, dt.date(2019, 1, 1), 2), (1, t + dt.timedelta(days=40), dt.date(2018, 1, 1), 3)],
        "k long, arrived timestamp, month date, uid long",
    )
    out = with_prior_max(df, "k", F.trunc("arrived", "month"), F.unix_micros("arrived"), "month", "prior")
    got = {r.uid: r.prior for r in out.collect()}
    assert got == {1: None, 2: None, 3: dt.date(2019, 2, 1)}
