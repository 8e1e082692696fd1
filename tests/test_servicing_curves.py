"""Prepayment curve on a hand-built feed with known answers."""

from __future__ import annotations

import datetime as dt

from loanlens.operators.servicing import prepayment_curve

JAN = dt.date(2016, 1, 1)


def _month_end(months_after_jan: int) -> dt.datetime:
    y, m = divmod(months_after_jan, 12)
    return dt.datetime(2016 + y, m + 1, 28)


def test_prepayment_curve(spark):
    loans = spark.createDataFrame(
        [
            (1, JAN, " 36 months", True),  # pays off at month 2: prepaid
            (2, JAN, " 36 months", True),  # charged off at 1, a later payoff report does not count
            (3, JAN, None, True),  # paid off at 2 but has no term: closes without prepaying
            (4, JAN, "3 months", True),  # paid off at month 3 = term: not early
            (5, JAN, " 36 months", True),  # never reports: open throughout
            (6, JAN, " 36 months", False),  # invalid: left out
        ],
        "id long, issue_month date, term string, is_valid boolean",
    )
    reports = [
        (1, 0, "Current"), (1, 2, "Fully Paid"), (1, 3, "Fully Paid"),
        (2, 1, "Charged Off"), (2, 2, "Fully Paid"),
        (3, 2, "Does not meet the credit policy. Status:Fully Paid"),
        (4, 1, "Current"), (4, 3, "Fully Paid"),
        (6, 1, "Fully Paid"),
    ]
    rows = [
        (i, loan, _month_end(m), status, _month_end(m) + dt.timedelta(days=2))
        for i, (loan, m, status) in enumerate(reports)
    ]
    feed = spark.createDataFrame(
        rows, "update_id long, loan_id long, as_of timestamp, loan_status string, received_at timestamp"
    )
    got = {
        r.months_on_book: (r.open_loans, r.prepaid, r.smm)
        for r in prepayment_curve(loans, feed).orderBy("months_on_book").collect()
    }
    assert got == {
        0: (5, 0, 0.0),
        1: (5, 0, 0.0),
        2: (4, 1, 0.25),
        3: (2, 0, 0.0),
    }


def test_status_spells_match_brute_force(spark):
    import random

    from loanlens.operators.servicing import status_spells

    rnd = random.Random(11)
    rows = []
    uid = 0
    for loan, n in [(1, 300), (2, 7), (3, 1)]:
        for _ in range(n):
            uid += 1
            m = rnd.randrange(0, 30)
            rows.append(
                (uid, loan, _month_end(m), rnd.choice(["Current", "Late (16-30 days)", "Fully Paid"]),
                 float(uid), _month_end(m) + dt.timedelta(hours=rnd.randrange(0, 500)))
            )
    feed = spark.createDataFrame(
        rows, "update_id long, loan_id long, as_of timestamp, loan_status string, total_pymnt double, received_at timestamp"
    ).repartition(4)
    got = sorted(
        (r.loan_id, r.spell, r.loan_status, r.valid_from, r.valid_to, r.reports, r.last_total_pymnt)
        for r in status_spells(feed).collect()
    )
    want = []
    for loan in (1, 2, 3):
        seq = sorted((r for r in rows if r[1] == loan), key=lambda r: (r[2], r[5], r[0]))
        spells = []
        for r in seq:
            if not spells or spells[-1]["status"] != r[3]:
                spells.append({"status": r[3], "from": r[2], "n": 0})
            spells[-1]["n"] += 1
            spells[-1]["paid"] = r[4]
        for i, sp in enumerate(spells):
            nxt = spells[i + 1]["from"] if i + 1 < len(spells) else None
            want.append((loan, i + 1, sp["status"], sp["from"], nxt, sp["n"], sp["paid"]))
    assert got == sorted(want)
