"""What failed loans cost: write-offs, recoveries and collection fees from the loss ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import BAD_STATUSES, nan_to_null
from loanlens.sources.store import materialize

KINDS = ["charge_off", "recovery", "fee"]


def ledger_amounts(ledger: DataFrame) -> DataFrame:
    """Ledger entries counted once, with ``written_off`` (null for other kinds) and ``recovered`` net of fees."""
    amount, kind = F.col("amount"), F.col("kind")
    entries = ledger.withColumn("amount", nan_to_null("amount")).filter(amount.isNotNull() & kind.isin(KINDS))
    return entries.dropDuplicates(["entry_id"]).select(
        "loan_id",
        "booked_on",
        F.when(kind == "charge_off", amount).alias("written_off"),
        F.when(kind == "recovery", amount).when(kind == "fee", -amount).otherwise(0.0).alias("recovered"),
    )


def reconcile(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Where the ledger and the loans disagree: one row per loan and broken rule.

    ``missing_write_off``: charged off, but never written off.
    ``paid_and_written_off``: fully paid, yet written off. ``status_behind``:
    written off, while the loan has another status or none. ``unknown_loan``:
    in the ledger only. ``above_funded``: more written off than was lent.
    ``above_written_off``: more recovered than was written off. Amounts are
    compared in cents; a missing one breaks no rule about amounts.
    """
    amount, kind = nan_to_null("amount"), F.col("kind")
    booked = ledger.dropDuplicates(["entry_id"]).groupBy("loan_id").agg(
        F.sum(F.when(kind == "charge_off", amount)).alias("written_off"),
        F.sum(F.when(kind == "recovery", amount).when(kind == "fee", -amount)).alias("recovered"),
    )
    known, lost = F.col("id").isNotNull(), F.col("written_off").isNotNull()
    failed = F.coalesce(F.col("loan_status").endswith("Charged Off"), F.lit(False))
    repaid = F.coalesce(F.col("loan_status").endswith("Fully Paid"), F.lit(False))
    cents = {c: F.round(c, 2) for c in ("written_off", "recovered", "funded_amnt")}
    rules = {
        "missing_write_off": known & failed & ~lost,
        "paid_and_written_off": known & repaid & lost,
        "status_behind": known & ~failed & ~repaid & lost,
        "unknown_loan": ~known,
        "above_funded": cents["written_off"] > cents["funded_amnt"],
        "above_written_off": cents["recovered"] > cents["written_off"],
    }
    broken = F.filter(F.array(*[F.when(rule, name) for name, rule in rules.items()]), lambda name: name.isNotNull())
    return (
        loans.select("id", "loan_status", "funded_amnt")
        .join(booked, F.col("id") == F.col("loan_id"), "full")
        .withColumn("recovered", F.coalesce("recovered", F.lit(0.0)))
        .select(
            F.coalesce("loan_id", "id").alias("loan_id"), F.explode(broken).alias("issue"), "loan_status", "funded_amnt", "written_off", "recovered"
        )
    )


def expected_loss(cohort: DataFrame, ledger: DataFrame) -> DataFrame:
    """Charge-off rate times unpaid share per issue year and grade, before and after recoveries.

    The shares come from failed loans with a write-off and a funded amount.
    """
    per_loan = ledger_amounts(ledger).groupBy(F.col("loan_id").alias("id")).agg(
        F.sum("written_off").alias("written_off"), F.sum("recovered").alias("recovered")
    )
    failed = F.col("loan_status").isin(BAD_STATUSES)
    measured = failed & F.col("written_off").isNotNull() & (F.col("funded_amnt") > 0)
    lost, back, lent = (F.sum(F.when(measured, F.col(c))) for c in ("written_off", "recovered", "funded_amnt"))
    rows = (
        cohort.filter(F.col("grade").isNotNull())
        .join(per_loan, "id", "left")
        .groupBy("issue_year", "grade")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(failed).alias("failed"),
            F.count_if(measured).alias("measured"),
            F.avg(failed.cast("double")).alias("charge_off_rate"),
            F.try_divide(lost, lent).alias("unpaid_share"),
            F.try_divide(back, lost).alias("recovery_rate"),
        )
    )
    loss = F.col("charge_off_rate") * F.col("unpaid_share")
    none_failed = F.col("failed") == 0
    return rows.withColumns(
        {
            "expected_loss": F.when(none_failed, 0.0).otherwise(loss),
            "net_expected_loss": F.when(none_failed, 0.0).otherwise(loss * (1 - F.col("recovery_rate"))),
        }
    )


def net_loss_curve(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cumulative write-offs and recoveries of each issue quarter's valid loans by months on book."""
    vintage = materialize(
        loans.filter("is_valid").select(
            F.col("id").alias("loan_id"), "issue_month", F.trunc("issue_month", "quarter").alias("issue_quarter"), "funded_amnt"
        ),
        "vintage-loans",
    )
    # one row per loan and calendar month, so a loan's rows in the join are bounded by the calendar
    monthly = ledger_amounts(ledger).groupBy("loan_id", F.trunc("booked_on", "month").alias("_month")).agg(
        F.sum("written_off").alias("written_off"), F.sum("recovered").alias("recovered")
    )
    age = (F.year("_month") - F.year("issue_month")) * 12 + F.month("_month") - F.month("issue_month")
    cells = materialize(
        vintage.join(monthly, "loan_id")
        .withColumn("months_on_book", age)
        .filter("months_on_book >= 0")
        .groupBy("issue_quarter", "months_on_book")
        .agg(F.sum("written_off").alias("_lost"), F.sum("recovered").alias("_back")),
        "net-loss-cells",
    )
    last = cells.groupBy("issue_quarter").agg(F.max("months_on_book").alias("_last"))
    spine = last.select("issue_quarter", F.explode(F.sequence(F.lit(0), "_last")).alias("months_on_book"))
    funded = vintage.groupBy("issue_quarter").agg(F.sum("funded_amnt").alias("funded"))
    so_far = Window.partitionBy("issue_quarter").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spine.join(cells, ["issue_quarter", "months_on_book"], "left")
        .join(funded, "issue_quarter")
        .select(
            "issue_quarter",
            "months_on_book",
            "funded",
            F.coalesce(F.sum("_lost").over(so_far), F.lit(0.0)).alias("written_off"),
            F.coalesce(F.sum("_back").over(so_far), F.lit(0.0)).alias("recovered"),
        )
        .withColumn("net_loss_rate", F.try_divide(F.col("written_off") - F.col("recovered"), F.col("funded")))
    )
