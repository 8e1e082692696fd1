"""Evaluating repayment scores: classification metrics, ROC, lifts, calibration, drift.

The functions take a *scored table*: one row per loan and model with
``model_name``, ``prob``, ``good_loan`` (1 for Fully Paid), ``predicted``,
``return``, ``funded_amnt`` and ``total_pymnt``. The same functions serve the
bought outside scores and the package's own classifiers.

Nothing here orders all loans in one window. Counts are first reduced to one
row per (group, distinct score); ROC running sums then use the
range-bucketed running totals of ``loanlens.operators.ranking``, and the
threshold reports evaluate every threshold as a conditional aggregate in one
scan instead of one job per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import flag, utc_month
from loanlens.operators.cohort import returned_outcomes
from loanlens.operators.ranking import running_totals
from loanlens.operators.sequences import with_lag
from loanlens.sources.store import materialize

# Thresholds of the back-tests: 0.50 to 0.90 in steps of 0.05, as exact decimals.
THRESHOLDS = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9]

# Probability bands of the calibration and drift reports.
BANDS = 10

# Smallest band share used by the population stability index.
PSI_FLOOR = 0.0001


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (loan_id, model_name): the latest non-null score, the first one, and all rows.

    Latest is greatest ``scored_at`` then ``score_id``; first is the reverse.
    One aggregate, combined map-side.
    """
    ok = F.col("prob").isNotNull()
    key = F.struct("scored_at", "score_id", "prob")
    per = scores.groupBy("loan_id", "model_name").agg(
        F.max(F.when(ok, key)).alias("_last"),
        F.min(F.when(ok, key)).alias("_first"),
        F.count(F.lit(1)).alias("scores"),
    )
    return per.filter(F.col("_last").isNotNull()).select(
        "loan_id",
        "model_name",
        F.col("_last.score_id").alias("score_id"),
        F.col("_last.scored_at").alias("scored_at"),
        F.col("_last.prob").alias("prob"),
        F.col("_first.prob").alias("first_prob"),
        "scores",
    )


def scored_cohort(cohort: DataFrame, latest: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Cohort loans with each model's latest score, and the call made at ``cutoff``."""
    joined = cohort.join(
        latest.select(F.col("loan_id").alias("id"), "model_name", "prob"), "id", "inner"
    )
    return joined.withColumn("predicted", flag(F.col("prob") > F.lit(cutoff)))


def _cells(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    y, p = F.col("good_loan"), F.col("predicted")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def accuracy(scored: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Share of correct calls per group."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg(flag(F.col("predicted") == F.col("good_loan")).cast("double")).alias("accuracy"),
    )


def confusion(scored: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Four rows per group (actual x predicted), zero cells included."""
    cells = _cells(scored, by)
    entries = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("loans"))
            for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return cells.select(*by, F.explode(entries).alias("e")).select(*by, "e.actual", "e.predicted", "e.loans")


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def classification_report(scored: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Precision, recall, F1 and support per class, and their support-weighted mean."""
    c = _cells(scored, by)
    p0, r0 = _ratio(F.col("tn"), F.col("tn") + F.col("fn")), _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    p1, r1 = _ratio(F.col("tp"), F.col("tp") + F.col("fp")), _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    s0, s1 = F.col("tn") + F.col("fp"), F.col("tp") + F.col("fn")
    n = F.col("loans")

    def wavg(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, n)

    entries = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), _f1(p0, r0).alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), _f1(p1, r1).alias("f1"), s1.alias("support")),
        F.struct(
            F.lit("weighted avg").alias("label"),
            wavg(p0, p1).alias("precision"),
            wavg(r0, r1).alias("recall"),
            wavg(_f1(p0, r0), _f1(p1, r1)).alias("f1"),
            n.alias("support"),
        ),
    )
    return c.select(*by, F.explode(entries).alias("e")).select(*by, "e.*")


def score_counts(scored: DataFrame, by: Sequence[str], score: str = "prob") -> DataFrame:
    """Good and bad loans per group and distinct score."""
    return scored.groupBy(*by, score).agg(
        F.count_if(F.col("good_loan") == 1).alias("pos"),
        F.count_if(F.col("good_loan") == 0).alias("neg"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Exact ROC AUC (ties count half) from scores, and from the hard calls.

    AUC = sum over distinct scores of pos(s) x (bad loans below s + neg(s) / 2),
    divided by P x N. The running count of bad loans uses range-bucketed
    running totals, so no task sees more than a slice of a group's scores.

    The scored loans are reduced once to counts per (group, score, call) and
    that table is written once to the shared workspace: the ranking reads it
    several times, and each read of an unwritten table would rerun the scan
    and joins that produced it.
    """
    by = list(by)
    calls = materialize(score_counts(scored, [*by, "predicted"]), "score_calls")
    counts = calls.groupBy(*by, "prob").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    cum = running_totals(counts, by, "prob", ["neg"])
    part = cum.withColumn("_pairs", F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * F.lit(0.5)))
    area = part.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_pairs").alias("_pairs")
    )
    cells = calls.groupBy(*by).agg(
        F.sum(F.when(F.col("predicted") == 0, F.col("neg"))).alias("tn"),
        F.sum(F.when(F.col("predicted") == 1, F.col("neg"))).alias("fp"),
        F.sum(F.when(F.col("predicted") == 0, F.col("pos"))).alias("fn"),
        F.sum(F.when(F.col("predicted") == 1, F.col("pos"))).alias("tp"),
    ).fillna(0, ["tn", "fp", "fn", "tp"])
    tpr = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    tnr = F.try_divide(F.col("tn").cast("double"), (F.col("tn") + F.col("fp")).cast("double"))
    labels = cells.select(*by, ((tpr + tnr) / F.lit(2.0)).alias("auc_label"))
    both = F.col("positives").cast("double") * F.col("negatives")
    return area.join(labels, by, "inner").select(
        *by,
        "positives",
        "negatives",
        F.when(both > 0, F.col("_pairs") / both).alias("auc_score"),
        F.when(both > 0, F.col("auc_label")).alias("auc_label"),
    )


def approx_roc_auc(scored: DataFrame, by: Sequence[str] = ("model_name",), bins: int = 100_000) -> DataFrame:
    """ROC AUC from fixed-width score bins; pairs inside one bin count half.

    The reduced table has at most groups x (bins + 1) rows whatever the
    cohort size, so its ordered window is small. Scores with at most five
    decimals fall one per bin and the result is exact.
    """
    by = list(by)
    binned = scored.withColumn("_bin", F.least(F.greatest(F.round(F.col("prob") * F.lit(bins)), F.lit(0)), F.lit(bins)))
    counts = binned.groupBy(*by, "_bin").agg(
        F.count_if(F.col("good_loan") == 1).alias("pos"), F.count_if(F.col("good_loan") == 0).alias("neg")
    )
    # groups x (bins + 1) rows at most
    below = F.coalesce(
        F.sum("neg").over(Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    part = counts.withColumn("_pairs", F.col("pos") * (below + F.col("neg") * F.lit(0.5)))
    area = part.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_pairs").alias("_pairs")
    )
    both = F.col("positives").cast("double") * F.col("negatives")
    return area.filter(both > 0).select(*by, "positives", "negatives", (F.col("_pairs") / both).alias("auc"))


def roc_curve(scored: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """ROC points per distinct score in descending order, collinear interior points dropped.

    An origin point (0, 0) with null threshold is point 0. A group without
    both classes gives no rows. Neighbouring points are found by joining on
    the exact rank, not by an ordered window over the whole group. The
    counts per distinct score are written once, as in ``roc_auc``.
    """
    by = list(by)
    counts = materialize(score_counts(scored, by), "score_counts").withColumn("_one", F.lit(1))
    cum = running_totals(counts, by, "prob", ["pos", "neg", "_one"], descending=True)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("K"))
    totals = totals.filter((F.col("P") > 0) & (F.col("N") > 0))
    ranked = cum.withColumn("_rank", F.col("cum__one")).join(totals, by, "inner")
    nxt = ranked.select(
        *by, (F.col("_rank") - 1).alias("_rank"), F.col("pos").alias("_npos"), F.col("neg").alias("_nneg")
    )
    linked = ranked.join(nxt, [*by, "_rank"], "left")
    interior = (F.col("_rank") > 1) & (F.col("_rank") < F.col("K"))
    same_step = (F.col("pos") == F.col("_npos")) & (F.col("neg") == F.col("_nneg"))
    kept = linked.filter(~(interior & same_step)).withColumn("_keep", F.lit(1))
    numbered = running_totals(kept, by, "prob", ["_keep"], descending=True)
    points = numbered.select(
        *by,
        F.col("cum__keep").cast("int").alias("point"),
        F.col("prob").alias("threshold"),
        (F.col("cum_neg") / F.col("N").cast("double")).alias("fpr"),
        (F.col("cum_pos") / F.col("P").cast("double")).alias("tpr"),
    )
    origins = totals.select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origins.unionByName(points)


def _returns(selected: Column | None) -> list[Column]:
    """Count, mean return and weighted return, optionally restricted to ``selected``."""

    def pick(c: Column) -> Column:
        return c if selected is None else F.when(selected, c)

    ok = F.col("total_pymnt").isNotNull() & F.col("funded_amnt").isNotNull()
    paid = F.sum(pick(F.when(ok, F.col("total_pymnt"))))
    funded = F.sum(pick(F.when(ok, F.col("funded_amnt"))))
    return [
        F.count(pick(F.lit(1))),
        F.avg(pick(F.col("return"))),
        F.try_divide(paid, funded) - F.lit(1.0),
    ]


def selection_return(scored: DataFrame, threshold: float = 0.8, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """All loans with a return against those scored above ``threshold``: mean and weighted return."""
    used = scored.filter(F.col("return").isNotNull())
    sel = F.col("prob") > F.lit(threshold)
    n_all, m_all, w_all = _returns(None)
    n_sel, m_sel, w_sel = _returns(sel)
    return used.groupBy(*by).agg(
        n_all.alias("loans"),
        n_sel.alias("selected"),
        m_all.alias("mean_return_all"),
        m_sel.alias("mean_return_selected"),
        w_all.alias("weighted_return_all"),
        w_sel.alias("weighted_return_selected"),
    )


def threshold_returns(scored: DataFrame, by: Sequence[str], thresholds: Sequence[float] = tuple(THRESHOLDS)) -> DataFrame:
    """Per group and threshold: loans, selected, mean and weighted return of all and selected.

    All thresholds are conditional aggregates of one scan; the result is
    reshaped to one row per threshold afterwards.
    """
    used = scored.filter(F.col("return").isNotNull())
    aggs = []
    n_all, m_all, w_all = _returns(None)
    aggs += [n_all.alias("loans"), m_all.alias("_m_all"), w_all.alias("_w_all")]
    for i, t in enumerate(thresholds):
        n, m, w = _returns(F.col("prob") > F.lit(float(t)))
        aggs += [n.alias(f"_n{i}"), m.alias(f"_m{i}"), w.alias(f"_w{i}")]
    wide = used.groupBy(*by).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"_n{i}").alias("selected"),
                F.col("_m_all").alias("mean_return_all"),
                F.col(f"_m{i}").alias("mean_return_selected"),
                F.col("_w_all").alias("weighted_return_all"),
                F.col(f"_w{i}").alias("weighted_return_selected"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return wide.select(*by, "loans", F.explode(entries).alias("e")).select(*by, "loans", "e.*").withColumns(
        {
            "lift": F.col("mean_return_selected") - F.col("mean_return_all"),
            "weighted_lift": F.col("weighted_return_selected") - F.col("weighted_return_all"),
        }
    )


def mean_lift(lifts: DataFrame, group: str) -> DataFrame:
    """Per threshold: unweighted mean lift across groups, null when any group selects nothing."""
    all_present = F.count(F.lit(1)) == F.count("lift")
    all_weighted = F.count(F.lit(1)) == F.count("weighted_lift")
    return lifts.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count("lift").alias("usable_groups"),
        F.when(all_present, F.avg("lift")).alias("mean_lift"),
        F.avg("lift").alias("mean_lift_usable"),
        F.when(all_weighted, F.avg("weighted_lift")).alias("mean_weighted_lift"),
    )


def band_of(prob: Column, bands: int = BANDS) -> Column:
    """Band b holds prob in [b / bands, (b + 1) / bands); 1 goes to the last band."""
    b0 = F.floor(prob * F.lit(float(bands))).cast("int")
    low = b0.cast("double") / F.lit(float(bands))
    high = (b0 + 1).cast("double") / F.lit(float(bands))
    fixed = F.when(prob < low, b0 - 1).when(prob >= high, b0 + 1).otherwise(b0)
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bands - 1))


def calibration(scored: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Per group and probability band: loans, mean score, repaid rate, gap, mean return."""
    banded = scored.withColumn("band", band_of(F.col("prob")))
    return (
        banded.groupBy(*by, "band")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.avg("prob").alias("mean_prob"),
            F.avg(F.col("good_loan").cast("double")).alias("repaid_rate"),
            F.avg("return").alias("mean_return"),
        )
        .withColumn("gap", F.col("repaid_rate") - F.col("mean_prob"))
        .select(*by, "band", "loans", "mean_prob", "repaid_rate", "gap", "mean_return")
    )


def drift(scores: DataFrame) -> DataFrame:
    """Monthly score volume, distribution and PSI against the model's previous month.

    One grouped pass over the scores gives each (model, month) its figures
    and its band counts as an array; that table (models x months rows) is
    written once, and the shares and the month-over-month PSI are read from
    it.
    """
    rows = scores.filter(F.col("prob").isNotNull()).withColumns(
        {"score_month": utc_month("scored_at"), "band": band_of(F.col("prob"))}
    )
    monthly = materialize(
        rows.groupBy("model_name", "score_month").agg(
            F.count(F.lit(1)).alias("scores"),
            F.count_distinct("loan_id").alias("loans"),
            F.avg("prob").alias("mean_prob"),
            F.avg(flag(F.col("prob") > F.lit(0.8)).cast("double")).alias("share_above_08"),
            F.array(*[F.count_if(F.col("band") == F.lit(b)) for b in range(BANDS)]).alias("_bands"),
        ),
        "score_months",
    )
    shares = monthly.select("model_name", "score_month", "scores", F.posexplode("_bands").alias("band", "n")).select(
        "model_name",
        "score_month",
        "band",
        F.greatest(F.col("n") / F.col("scores"), F.lit(PSI_FLOOR)).alias("share"),
    )
    # one row per model and month: the window holds months, not scores
    prev = monthly.select(
        "model_name",
        "score_month",
        F.lag("score_month").over(Window.partitionBy("model_name").orderBy("score_month")).alias("prev_month"),
    )
    prev_shares = shares.select(
        "model_name", F.col("score_month").alias("prev_month"), "band", F.col("share").alias("prev_share")
    )
    terms = (
        prev.filter(F.col("prev_month").isNotNull())
        .join(shares, ["model_name", "score_month"], "inner")
        .join(prev_shares, ["model_name", "prev_month", "band"], "inner")
        .groupBy("model_name", "score_month")
        .agg(F.sum((F.col("share") - F.col("prev_share")) * F.log(F.col("share") / F.col("prev_share"))).alias("psi"))
    )
    return monthly.drop("_bands").join(terms, ["model_name", "score_month"], "left")


def _mean_ranks(pairs: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank of each distinct ``value`` per group of weighted ``pairs``; equal values share their mean rank."""
    counts = pairs.groupBy(*keys, value).agg(F.sum("_n").alias("_equal"))
    rank = F.col("cum__equal") - (F.col("_equal") - 1) / 2
    return running_totals(counts, keys, value, ["_equal"]).select(*keys, value, rank.alias(f"_rank_{value}"))


def rank_stability(scores: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """How far new scores moved from each loan's previous one, per model and month of rescoring.

    ``crossed_share`` counts moves over ``cutoff``; ``rank_correlation`` is
    Spearman's, null where all previous or all new scores are equal.
    """
    keys = ["model_name", "rescore_month"]
    sequence = scores.filter(F.col("prob").isNotNull()).select(
        F.struct("loan_id", "model_name").alias("_loan"), "scored_at", "score_id", "prob", utc_month("scored_at").alias("rescore_month")
    )
    lagged = with_lag(sequence, "_loan", "rescore_month", ["scored_at", "score_id"], ["prob"])
    rescores = materialize(
        lagged.filter(F.col("prev_prob").isNotNull()).select("_loan.*", "rescore_month", "prev_prob", "prob"), "rescores"
    )
    change = F.col("prob") - F.col("prev_prob")
    moves = rescores.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rescores"),
        F.count_distinct("loan_id").alias("loans"),
        F.avg(change).alias("mean_change"),
        F.avg(F.abs(change)).alias("mean_abs_change"),
        F.avg(((F.col("prob") > cutoff) != (F.col("prev_prob") > cutoff)).cast("double")).alias("crossed_share"),
    )
    pairs = rescores.groupBy(*keys, "prev_prob", "prob").agg(F.count(F.lit(1)).alias("_n"))
    # one row per model and month; ranks of n scores average (n + 1) / 2
    middle = F.broadcast(moves.select(*keys, ((F.col("rescores") + 1) / 2).alias("_middle")))
    ranked = pairs.join(middle, keys)
    for value in ("prev_prob", "prob"):
        ranked = ranked.join(_mean_ranks(pairs, keys, value), [*keys, value])
    old, new = (F.col(f"_rank_{value}") - F.col("_middle") for value in ("prev_prob", "prob"))
    spread = F.sqrt(F.sum(F.col("_n") * old * old)) * F.sqrt(F.sum(F.col("_n") * new * new))
    correlation = ranked.groupBy(*keys).agg(F.try_divide(F.sum(F.col("_n") * old * new), spread).alias("rank_correlation"))
    return moves.join(correlation, keys)


def swap_set(cohort: DataFrame, latest: DataFrame, old: str, new: str, threshold: float = 0.8) -> DataFrame:
    """Outcomes of the loans that both, one or neither of two models accept (score above ``threshold``)."""

    def score(model: str) -> Column:
        return F.max(F.when(F.col("model_name") == model, F.col("prob")))

    both = latest.groupBy(F.col("loan_id").alias("id")).agg(score(old).alias("_old"), score(new).alias("_new"))
    both = both.filter(F.col("_old").isNotNull() & F.col("_new").isNotNull())
    accepts = ["v1_accepts", "v2_accepts"]
    found = (
        cohort.join(both, "id")
        .withColumns({"v1_accepts": F.col("_old") > threshold, "v2_accepts": F.col("_new") > threshold})
        .groupBy(*accepts)
        .agg(*returned_outcomes())
    )
    cells = cohort.sparkSession.createDataFrame(
        [(a, b) for a in (False, True) for b in (False, True)], "v1_accepts boolean, v2_accepts boolean"
    )
    return cells.join(found, accepts, "left").fillna(0, ["loans"])
