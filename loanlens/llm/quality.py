"""Quality rules for documents: text statistics and cross-document line frequency.

Everything is column expressions, joins and aggregates. Lines that recur in
many documents of one host (menus, footers, licence notes) are removed, and a
document left with little text of its own is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.sources.store import materialize

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda would otherwise be computed again for every
    element that the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that the text holds twice or more."""

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
        )

    def covered(starts: Column) -> Column:
        widths = F.transform(
            starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))
        )
        return F.aggregate(widths, F.lit(0), lambda total, w: total + w)

    def repeats(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda w, i: (w["h"] == F.get(ordered, i + 1)["h"])
            | ((i > 0) & (w["h"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["h"])),
        )
        return bind(F.array_sort(F.transform(same, lambda w: w["i"])), covered)

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bind(ordered, repeats))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: bind(windows(hashes), count))


def text_statistics(text: Column) -> dict[str, Column]:
    """Word, symbol and repetition counts of a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": bind(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).cast("long"),
    }


def normalised_line(line: Column) -> Column:
    """A line in lower case with digits as zeros and single spaces, for comparing."""
    return F.trim(F.regexp_replace(F.translate(F.lower(line), "123456789", "000000000"), SPACE, " "))


def frequent_lines(docs: DataFrame, host: str, max_share: float, min_docs: int) -> DataFrame:
    """Lines to remove per document: ``_id, _text_hash, _lines (positions), _words``.

    A line goes when more than ``max_share`` of its host's different texts hold
    it, and more than ``min_docs``. Exact copies of a text count once, and the
    host's first document (by id) keeps the line, so that nothing vanishes from
    the corpus altogether.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = materialize(
        docs.select(
            F.col("doc_id").alias("_id"),
            F.xxhash64(text).alias("_text_hash"),
            F.col(host).alias("_host"),
            F.posexplode(F.split(text, "\n")).alias("_pos", "_line"),
        )
        .select(
            "_id",
            "_text_hash",
            "_host",
            "_pos",
            F.regexp_count("_line", F.lit(WORD)).alias("_n"),
            F.xxhash64(normalised_line(F.col("_line"))).alias("_hash"),
        )
        .filter("_n > 0"),
        "document-lines",
    )
    common = (
        lines.groupBy("_host", "_hash")
        .agg(F.count_distinct("_text_hash").alias("_texts"), F.min("_id").alias("_first"))
        .filter(F.col("_texts") > min_docs)
    )
    hosts = lines.select("_host", "_text_hash").distinct().groupBy("_host").agg(F.count("*").alias("_all"))
    c, h = common.alias("c"), hosts.alias("h")
    common = c.join(h, F.col("c._host").eqNullSafe(F.col("h._host")) & (F.col("_texts") > max_share * F.col("_all"))).select("c.*")
    a, b = lines.alias("a"), common.alias("b")
    hit = (
        F.col("a._host").eqNullSafe(F.col("b._host"))
        & (F.col("a._hash") == F.col("b._hash"))
        & ~F.col("a._id").eqNullSafe(F.col("b._first"))
    )
    return (
        a.join(b, hit)
        .groupBy("a._id", "a._text_hash")
        .agg(F.collect_set(F.struct("a._pos", "a._n")).alias("_cut"))
        .select(
            "_id",
            "_text_hash",
            F.transform("_cut", lambda x: x["_pos"]).alias("_lines"),
            F.aggregate("_cut", F.lit(0).cast("long"), lambda t, x: t + x["_n"]).alias("_words"),
        )
    )


def _without(text: Column, cut: Column) -> Column:
    def rest(lines: Column) -> Column:
        keep = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
        return F.array_join(F.transform(keep, lambda i: F.get(lines, i)), "\n")

    return F.when(cut.isNull(), text).otherwise(bind(F.split(text, "\n"), rest))


def quality_rules(
    docs: DataFrame,
    host: str = "source",
    max_share: float = 0.04,
    min_docs: int = 20,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_left: float = 0.5,
) -> DataFrame:
    """Judge every document and remove the lines its host repeats.

    A line is repeated when more than ``max_share`` of the host's different
    texts hold it, and more than ``min_docs`` of them.

    Returns the columns of ``docs`` with ``text`` cleaned, and the statistics
    of the whole text as it was, ``n_cut_words``, ``base_failed`` and ``kept``.
    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows. ``kept`` is
    false for those and for documents with less than ``min_left`` of their
    words left.

    A null text has no words and fails; a null host is a host of its own.
    Repeated rows are judged alike and all returned. An empty table gives an
    empty result. A column of ``docs`` named like a result column is replaced.
    """
    judged = docs.withColumns(
        text_statistics(F.col("text")) | {"_hash": F.xxhash64(F.coalesce(F.col("text"), F.lit("")))}
    )
    cut = frequent_lines(docs, host, max_share, min_docs)
    joined = judged.join(
        cut, judged["doc_id"].eqNullSafe(cut["_id"]) & (judged["_hash"] == cut["_text_hash"]), "left"
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    n_cut = F.coalesce(F.col("_words"), F.lit(0).cast("long"))
    return joined.withColumns(
        {
            "text": _without(F.col("text"), F.col("_lines")),
            "n_cut_words": n_cut,
            "base_failed": failed,
            "kept": ~failed & (F.col("n_words") - n_cut >= min_left * F.col("n_words")),
        }
    ).drop("_hash", "_id", "_text_hash", "_lines", "_words")
