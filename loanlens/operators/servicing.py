"""The monthly servicing feed: usable reports, per-loan sequences and feed health.

A *usable* report has a status and a payment total; redelivered copies of a
message (same ``update_id``, identical values) count once. Status text is
canonicalised (trimmed, matched case-insensitively). A loan's reports are
ordered by ``as_of``, then ``received_at``, then ``update_id``.

Latest-per-loan results use ``max(struct(order..., values...))``, which
combines map-side. Sequence results (spells, transitions, collected cash)
need the previous report of the same loan; they window each (loan,
``as_of``) and carry the last report of one reporting month to the next
through a table with one row per loan and month (``operators.sequences``),
so a loan with an outsized share of the feed is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import (
    BAD_STATUSES,
    CLOSED_STATUSES,
    PAID_OFF_STATUSES,
    canonical_status,
    month_start,
    utc_month,
    nan_to_null,
)
from loanlens.operators.sequences import with_lag, with_prior_max
from loanlens.sources.store import materialize

ORDER = ["as_of", "received_at", "update_id"]

# Days after as_of beyond which a report counts as late.
LATE_DAYS = 30


def distinct_messages(updates: DataFrame) -> DataFrame:
    """One row per update_id (copies share all values)."""
    return updates.dropDuplicates(["update_id"])


def usable_reports(updates: DataFrame) -> DataFrame:
    """Deduplicated reports with a status and a payment total, status canonicalised."""
    typed = updates.withColumns(
        {"total_pymnt": nan_to_null("total_pymnt"), "loan_status": canonical_status("loan_status")}
    )
    return distinct_messages(
        typed.filter(F.col("loan_status").isNotNull() & F.col("total_pymnt").isNotNull())
    )


def latest_report(reports: DataFrame) -> DataFrame:
    """Per loan: the last report in report order and the number of reports."""
    row = F.struct(*ORDER, "loan_status", "total_pymnt", "last_pymnt_d")
    return reports.groupBy("loan_id").agg(F.max(row).alias("_r"), F.count(F.lit(1)).alias("reports")).select(
        "loan_id",
        F.col("_r.loan_status").alias("loan_status"),
        F.col("_r.total_pymnt").alias("total_pymnt"),
        F.col("_r.last_pymnt_d").alias("last_pymnt_d"),
        F.col("_r.as_of").alias("as_of"),
        F.col("_r.received_at").alias("received_at"),
        F.col("_r.update_id").alias("update_id"),
        "reports",
    )


def known_at(reports: DataFrame, cutoff: str) -> DataFrame:
    """Reports known at ``cutoff`` (UTC date and time): event time and arrival both at or before it."""
    ts = F.lit(f"{cutoff}+00:00").cast("timestamp")
    return reports.filter((F.col("as_of") <= ts) & (F.col("received_at") <= ts))


def upsert_status(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Loans with the status, payments and last payment month of their latest report.

    All other columns stay. ``status_as_of`` says which report a loan's status
    comes from (null: the extract); a report older than that changes nothing.
    """
    latest = latest_report(reports).select(
        F.col("loan_id").alias("id"),
        F.col("loan_status").alias("_status"),
        F.col("total_pymnt").alias("_paid"),
        month_start("last_pymnt_d").alias("_last_month"),
        F.col("as_of").alias("_as_of"),
    )
    if "status_as_of" not in loans.columns:
        loans = loans.withColumn("status_as_of", F.lit(None).cast("timestamp"))
    newer = F.col("_as_of") >= F.coalesce("status_as_of", "_as_of")
    taken = {"loan_status": "_status", "total_pymnt": "_paid", "last_pymnt_month": "_last_month", "status_as_of": "_as_of"}
    merged = loans.join(latest, "id", "left").withColumns(
        {column: F.when(newer, F.col(new)).otherwise(F.col(column)) for column, new in taken.items()}
    )
    return merged.drop(*taken.values())


def with_previous(reports: DataFrame) -> DataFrame:
    """Add the previous report's status and payment total (null for a loan's first)."""
    lagged = with_lag(reports, "loan_id", "as_of", ORDER, ["loan_status", "total_pymnt"])
    return lagged.withColumnRenamed("prev_loan_status", "prev_status")


def _spell_numbers(reports: DataFrame) -> DataFrame:
    """Reports with ``spell``: the number of status changes up to them in report order, from 1.

    Reports are windowed per (loan, ``as_of``). One table with a row per
    (loan, ``as_of``) carries each month's first and last status and its
    count of changes inside the month; a window over that table gives each
    month the status it follows and the spells begun before it. A loan with an
    outsized share of the feed is spread over its months, and the feed is
    windowed once.
    """
    w = Window.partitionBy("loan_id", "as_of").orderBy(*ORDER)
    local = reports.withColumns({"_prev": F.lag("loan_status").over(w), "_pos": F.row_number().over(w)})
    local = local.withColumn("_change", F.when(F.col("_prev") != F.col("loan_status"), 1).otherwise(0))
    local = local.withColumn("_changes", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    months = local.groupBy("loan_id", "as_of").agg(
        F.min(F.struct(*ORDER, "loan_status")).alias("_first"),
        F.max(F.struct(*ORDER, "loan_status")).alias("_last"),
        F.sum("_change").alias("_inside"),
    )
    # one row per (loan, as_of): a loan's rows here are bounded by its months
    by_month = Window.partitionBy("loan_id").orderBy("as_of")
    follows = F.lag(F.col("_last.loan_status")).over(by_month)
    starts = months.withColumn(
        "_opens", F.when(follows.isNull() | (follows != F.col("_first.loan_status")), 1).otherwise(0)
    )
    carried = starts.select(
        "loan_id",
        "as_of",
        "_opens",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_inside")).over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    joined = local.join(carried, ["loan_id", "as_of"], "inner")
    spell = F.col("_before") + F.col("_opens") + F.col("_changes")
    return joined.withColumn("spell", spell.cast("int")).drop("_prev", "_pos", "_change", "_changes", "_opens", "_before")


def status_spells(reports: DataFrame) -> DataFrame:
    """One row per unbroken spell of the same status per loan, numbered in report order."""
    spells = _spell_numbers(reports).groupBy("loan_id", "spell").agg(
        F.max("loan_status").alias("loan_status"),
        F.min(F.struct(*ORDER)).alias("_first"),
        F.max(F.struct(*ORDER, "total_pymnt")).alias("_last"),
        F.count(F.lit(1)).alias("reports"),
    )
    # a spell ends where the loan's next spell starts: an equi-join, not a per-loan window;
    # the spells are written once so both sides of the join read the same files
    spells = materialize(spells, "spells")
    starts = spells.select(
        "loan_id", (F.col("spell") - 1).alias("spell"), F.col("_first.as_of").alias("valid_to")
    )
    return (
        spells.join(starts, ["loan_id", "spell"], "left")
        .select(
            "loan_id",
            "spell",
            "loan_status",
            F.col("_first.as_of").alias("valid_from"),
            "valid_to",
            "reports",
            F.col("_last.total_pymnt").alias("last_total_pymnt"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def loans_with_new_reports(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Ids of the loans that have other than the number of reports in their stored spells."""
    stored = history.groupBy("loan_id").agg(F.sum("reports").alias("_stored"))
    counted = reports.filter(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(F.count(F.lit(1)).alias("_now"))
    return counted.join(stored, "loan_id", "left").filter(~F.col("_now").eqNullSafe(F.col("_stored"))).select("loan_id")


def rebuild_spells(history: DataFrame, reports: DataFrame, touched: DataFrame) -> DataFrame:
    """Rebuild the spells of the ``touched`` loans; keep the others as stored."""
    kept = history.join(touched, "loan_id", "left_anti")
    redone = status_spells(reports.join(touched, "loan_id", "left_semi"))
    return kept.unionByName(redone)


def roll_rates(reports: DataFrame) -> DataFrame:
    """Transitions between consecutive reports per report month, with shares per from-status."""
    moves = with_previous(reports).filter(F.col("prev_status").isNotNull())
    counts = moves.groupBy(utc_month("as_of").alias("report_month"), F.col("prev_status").alias("from_status"), F.col("loan_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    # months x statuses x statuses rows at most
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("report_month", "from_status"))
    return counts.withColumn("share", share)


def grade_transitions(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Transitions between consecutive reports per grade, with their share of the from-status and mean days.

    They are counted per loan first, so a loan with many reports brings a few
    rows into the join. Loans that are unknown or have no grade are left out.
    """
    lagged = with_lag(reports.withColumn("_at", F.col("as_of")), "loan_id", "as_of", ORDER, ["loan_status", "_at"])
    days = (F.unix_micros("as_of") - F.unix_micros("prev__at")) / 86_400e6
    per_loan = (
        lagged.filter(F.col("prev_loan_status").isNotNull())
        .groupBy(F.col("loan_id").alias("id"), F.col("prev_loan_status").alias("from_status"), F.col("loan_status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(days).alias("_days"))
    )
    counts = (
        per_loan.join(loans.filter(F.col("grade").isNotNull()).select("id", "grade"), "id")
        .groupBy("grade", "from_status", "to_status")
        .agg(F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("loans"), F.sum("_days").alias("_days"))
    )
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("grade", "from_status"))
    return counts.withColumns({"share": share, "mean_days": F.col("_days") / F.col("transitions")}).drop("_days")


def collections(reports: DataFrame) -> DataFrame:
    """Cash collected per report month: rises in each loan's total payments."""
    moves = with_previous(reports).withColumn(
        "collected", F.col("total_pymnt") - F.coalesce(F.col("prev_total_pymnt"), F.lit(0.0))
    )
    return moves.groupBy(utc_month("as_of").alias("report_month")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("loan_id").alias("loans"),
        F.sum("collected").alias("collected"),
    )


def feed_health(updates: DataFrame) -> DataFrame:
    """Per arrival month: messages, distinct updates, redeliveries, late and out-of-order reports."""
    # copies of a message share all values, so one row per update_id keeps its copy count
    distinct = updates.groupBy("update_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.struct("loan_id", "as_of", "received_at")).alias("_m")
    ).select("update_id", "_copies", "_m.*")
    late = F.col("received_at") > F.col("as_of") + F.expr(f"INTERVAL {LATE_DAYS * 24} HOURS")
    prior = with_prior_max(
        distinct, "loan_id", utc_month("received_at"), F.unix_micros("received_at"), "as_of", "_prior_as_of"
    )
    flagged = prior.withColumns({"_late": late, "_ooo": F.coalesce(F.col("_prior_as_of") > F.col("as_of"), F.lit(False))})
    per = flagged.groupBy(utc_month("received_at").alias("arrival_month")).agg(
        F.sum("_copies").alias("messages"),
        F.count(F.lit(1)).alias("updates"),
        F.count_if("_late").alias("late"),
        F.count_if("_ooo").alias("out_of_order"),
    )
    return per.select(
        "arrival_month",
        "messages",
        "updates",
        (F.col("messages") - F.col("updates")).alias("redelivered"),
        "late",
        "out_of_order",
    )


def monthly_panel(reports: DataFrame) -> DataFrame:
    """Dense loan x month panel from first to last report month, carrying the last report forward."""
    per_month = reports.groupBy("loan_id", utc_month("as_of").alias("month")).agg(
        F.max(F.struct(*ORDER, "loan_status", "total_pymnt")).alias("_r")
    )
    span = per_month.groupBy("loan_id").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    months = span.select("loan_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    dense = months.join(per_month, ["loan_id", "month"], "left")
    # one row per loan and calendar month here, so a loan's window is bounded by the calendar
    w = Window.partitionBy("loan_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    carried = dense.withColumn("_c", F.last("_r", ignorenulls=True).over(w))
    return carried.select(
        "loan_id",
        "month",
        F.col("_c.loan_status").alias("loan_status"),
        F.col("_c.total_pymnt").alias("total_pymnt"),
        F.col("_r").isNotNull().alias("reported"),
    )


def charge_off_curve(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Cumulative failed share of each issue quarter's valid loans by months on book."""
    vintage = loans.filter(F.col("is_valid")).select(
        F.col("id").alias("loan_id"), "issue_month", F.trunc("issue_month", "quarter").alias("issue_quarter")
    )
    # the feed reduced to one row per loan and report month, so a loan's rows in the join are
    # bounded by the calendar
    monthly = reports.groupBy("loan_id", utc_month("as_of").alias("report_month")).agg(
        F.max(F.col("loan_status").isin(BAD_STATUSES)).alias("_bad")
    )
    mob = _months_between_starts("issue_month", "report_month")
    on_book = mob >= 0
    per_loan = (
        vintage.join(monthly, "loan_id", "left")
        .groupBy("loan_id", "issue_quarter")
        .agg(
            F.min(F.when(on_book & F.col("_bad"), mob)).alias("fail_mob"),
            F.max(F.when(on_book, mob)).alias("max_mob"),
        )
    )
    # every valid loan with its failure month (if any), reduced to a quarters x months table
    # that is written once and read by each branch below
    cells = materialize(
        per_loan.groupBy("issue_quarter", "fail_mob").agg(F.count(F.lit(1)).alias("_n"), F.max("max_mob").alias("max_mob")),
        "charge_off_cells",
    )
    sizes = cells.groupBy("issue_quarter").agg(F.sum("_n").alias("loans"), F.max("max_mob").alias("max_mob"))
    fails = cells.filter(F.col("fail_mob").isNotNull()).select(
        "issue_quarter", F.col("fail_mob").alias("months_on_book"), F.col("_n").alias("_new")
    )
    spine = sizes.select("issue_quarter", F.explode(F.sequence(F.lit(0), F.col("max_mob"))).alias("months_on_book"))
    w = Window.partitionBy("issue_quarter").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    curve = (
        spine.join(fails, ["issue_quarter", "months_on_book"], "left")
        .join(sizes.select("issue_quarter", "loans"), "issue_quarter", "inner")
        .withColumn("failed", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w))
    )
    return curve.select(
        "issue_quarter",
        "months_on_book",
        "loans",
        "failed",
        (F.col("failed") / F.col("loans").cast("double")).alias("rate"),
    )


def _months_between_starts(start: str, end: str) -> F.Column:
    """Whole calendar months from month ``start`` to month ``end`` (both first days of a month)."""
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def prepayment_curve(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Monthly prepayment speed of each issue quarter's valid loans by months on book.

    A loan closes at the months on book of its first report (in report
    order) with a closing status; it prepaid there when that status is a
    paid-off one and the month is before its term ends. ``open_loans`` at m
    counts the quarter's loans not closed before m, ``smm`` is prepaid /
    open (single monthly mortality) and ``cpr`` the annualised
    1 - (1 - smm)^12.
    """
    vintage = loans.filter(F.col("is_valid")).select(
        F.col("id").alias("loan_id"),
        "issue_month",
        F.trunc("issue_month", "quarter").alias("issue_quarter"),
        F.regexp_extract("term", r"([0-9]+)", 1).try_cast("int").alias("term_months"),
    )
    # the feed reduced to one row per loan and report month (its first closing report, if any),
    # so a loan's rows in the join are bounded by the calendar
    closing = F.col("loan_status").isin(CLOSED_STATUSES)
    monthly = reports.groupBy("loan_id", utc_month("as_of").alias("report_month")).agg(
        F.min(F.when(closing, F.struct(*ORDER, "loan_status"))).alias("_first_close")
    )
    mob = _months_between_starts("issue_month", "report_month")
    on_book = mob >= 0
    per_loan = (
        vintage.join(monthly, "loan_id", "left")
        .groupBy("loan_id", "issue_quarter", "term_months")
        .agg(
            F.min(F.when(on_book & F.col("_first_close").isNotNull(), F.struct(F.col("_first_close"), mob.alias("mob")))).alias(
                "_close"
            ),
            F.max(F.when(on_book, mob)).alias("max_mob"),
        )
    )
    prepaid = F.coalesce(
        F.col("_close._first_close.loan_status").isin(PAID_OFF_STATUSES) & (F.col("_close.mob") < F.col("term_months")),
        F.lit(False),
    )
    # every valid loan with its closing month (if any), reduced to a quarters x months table
    # that is written once and read by each branch below
    cells = materialize(
        per_loan.groupBy("issue_quarter", F.col("_close.mob").alias("close_mob")).agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(prepaid).alias("_prepaid"), F.max("max_mob").alias("max_mob")
        ),
        "prepayment_cells",
    )
    sizes = cells.groupBy("issue_quarter").agg(F.sum("_n").alias("loans"), F.max("max_mob").alias("max_mob"))
    exits = cells.filter(F.col("close_mob").isNotNull()).select(
        "issue_quarter",
        F.col("close_mob").alias("months_on_book"),
        F.col("_n").alias("_closed"),
        F.col("_prepaid").alias("prepaid"),
    )
    spine = sizes.select("issue_quarter", F.explode(F.sequence(F.lit(0), F.col("max_mob"))).alias("months_on_book"))
    before = Window.partitionBy("issue_quarter").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, -1)
    curve = (
        spine.join(exits, ["issue_quarter", "months_on_book"], "left")
        .join(sizes.select("issue_quarter", "loans"), "issue_quarter", "inner")
        .withColumns(
            {
                "open_loans": F.col("loans") - F.coalesce(F.sum(F.coalesce(F.col("_closed"), F.lit(0))).over(before), F.lit(0)),
                "prepaid": F.coalesce(F.col("prepaid"), F.lit(0)),
            }
        )
    )
    smm = F.when(F.col("open_loans") > 0, F.col("prepaid") / F.col("open_loans").cast("double"))
    return curve.select(
        "issue_quarter",
        "months_on_book",
        "open_loans",
        "prepaid",
        smm.alias("smm"),
        (F.lit(1.0) - F.pow(F.lit(1.0) - smm, F.lit(12.0))).alias("cpr"),
    )
