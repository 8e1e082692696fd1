"""Each corpus operator applied to the tables of one data folder.

``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) are
Parquet tables below ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import decontaminate, lengths, mixture, quality, shards, simhash, url_filters
from loanlens.llm.alignment import align_tokens
from loanlens.llm.byte_pieces import decode_texts, encode_texts
from loanlens.llm.fuzzy_lines import fuzzy_line_groups
from loanlens.llm.markov import score_texts
from loanlens.llm.repeats import remove_repeats
from loanlens.llm.whitening import fixed_point, whiten
from loanlens.sources.tables import table_path

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

#: Target weights below a mixture's root: the largest source is one domain, the others another.
MIXTURE_WEIGHTS = {("crawl",): 1.0, ("curated",): 2.0, ("crawl", "en"): 3.0, ("curated", "en"): 2.0}
MAIN_SOURCE = "src0"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by url rules and its host's standing."""
    return url_filters.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return quality.quality_rules(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_cut_words"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents have each encoded length, with totals for every context limit."""
    return lengths.length_histogram(read(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = decontaminate.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.simhash_groups(read(spark, data_dir, "documents"), shingle=4, radius=4)


def mixture_domain() -> Column:
    return F.when(F.col("source") == MAIN_SOURCE, "crawl").otherwise("curated")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents and passes that bring domains, languages and sources to their target weights."""
    return mixture.mix_sources(
        read(spark, data_dir, "documents"), weights=MIXTURE_WEIGHTS, domain=mixture_domain()
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token sequences of one length in training order, and where each lies."""
    return shards.sequence_files(read(spark, data_dir, "documents"))


def fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the corpus with its group of similar lines and whether it stays."""
    return fuzzy_line_groups(read(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the corpus."""
    return score_texts(read(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in 16 uncorrelated components of unit variance, one row per component.

    Entries are taken in steps of 1/64. ``deviation`` is the squared distance
    from the mean times the squared number of fitted vectors ``n``, a whole
    number; ``explained`` is the component's share of all variance.
    """
    entries = fixed_point(F.col("embedding"), 64, 1_000_000)
    rows, model = whiten(read(spark, data_dir, "embeddings").select("vec_id", entries.alias("vector")), components=16)
    n, sums = F.lit(model.n).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in model.sums]).cast("array<bigint>")
    squares = F.zip_with("vector", sums, lambda x, s: (n * x - s) * (n * x - s))
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation")
    return rows.select("vec_id", deviation, F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.error).alias("identity_error"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_texts(encode_texts(read(spark, data_dir, "documents"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, with a checksum of the groups."""
    return align_tokens(
        read(spark, data_dir, "documents"), keep_groups=lambda g: F.when(g == "", "").otherwise(F.sha2(g, 256))
    ).withColumnRenamed("groups", "groups_sha256")
