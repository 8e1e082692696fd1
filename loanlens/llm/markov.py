"""Language-model scores from a hidden Markov model trained over the whole corpus.

A latent state emits one of a bounded number of symbols: a frequent word, the
end of the text, or a class of rarer words, which share their class's
probability by their counts. The word counts stay distributed; the model
itself has a fixed size whatever the corpus.

Texts are numbered once into blocks of word ids. Baum-Welch passes read the
blocks, and expected counts are summed across partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loanlens.sources.store import materialize

END = 0
FREQUENT = 8191
CLASSES = 512
SYMBOLS = 1 + FREQUENT + CLASSES


@dataclass
class Model:
    """Start, transition and emission probabilities; emissions have one row per symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_model(symbol_counts: np.ndarray, states: int, seed: int) -> Model:
    """States that tend to stay, with the corpus's symbol shares tilted at random."""
    rng = np.random.default_rng(seed)
    emit = (symbol_counts[:, None] + 1.0) * rng.uniform(0.5, 1.5, (len(symbol_counts), states))
    move = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(move, 0.9)
    return Model(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _by_step(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The sequences' symbols step by step, longest sequence first in every step.

    Returns the order of the sequences, the symbols, and how many sequences
    reach each step. Step ``t`` lies in one piece, and sequence ``k`` has the
    same place in every step that it reaches.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    reach = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
    step = np.repeat(np.arange(len(reach)), reach)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(reach) - reach, reach)
    return order, symbols[starts[place] + step], reach.tolist()


def log_likelihood(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each symbol sequence, by the scaled forward recursion."""
    order, symbols, reach = _by_step(symbols, lengths)
    total, now, at, ones = np.zeros(len(lengths)), None, 0, np.ones(len(model.start))
    for n in reach:
        now = (model.start if now is None else now[:n] @ model.move) * model.emit[symbols[at : at + n]]
        scale = now @ ones
        now /= scale[:, None]
        total[:n] += np.log10(scale)
        at += n
    out = np.zeros(len(lengths))
    out[order] = total
    return out


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One Baum-Welch pass: expected emissions per symbol, then transitions, then starts, as rows."""
    states, ones = len(model.start), np.ones(len(model.start))
    _, symbols, reach = _by_step(symbols, lengths)
    emit = model.emit[symbols]
    forward, at = np.empty((len(symbols), states)), 0
    for t, n in enumerate(reach):
        now = forward[at : at + n]
        np.multiply(forward[at - reach[t - 1] :][:n] @ model.move if t else model.start, emit[at : at + n], out=now)
        scale = (1 / (now @ ones))[:, None]
        now *= scale
        emit[at : at + n] *= scale
        at += n
    moves, back = np.zeros((states, states)), np.ones((0, states))
    for t in range(len(reach) - 1, -1, -1):
        n = reach[t]
        at -= n
        if len(back) < n:
            back = np.concatenate([back, np.ones((n - len(back), states))])
        ahead = back * emit[at : at + n]
        forward[at : at + n] *= back
        if t:
            moves += forward[at - reach[t - 1] :][:n].T @ ahead
            back = ahead @ model.move.T
    emitted = np.stack([np.bincount(symbols, column, SYMBOLS) for column in np.ascontiguousarray(forward.T)], 1)
    first = forward[: reach[0]].sum(0, keepdims=True) if reach else np.zeros((1, states))
    return np.concatenate([emitted, moves * model.move, first])


def improved(counts: np.ndarray, prior: np.ndarray) -> Model:
    """The model that fits expected counts, with a little of the corpus's symbol shares in every state."""
    states = counts.shape[1]
    emit = counts[:SYMBOLS] + prior[:, None]
    move = counts[SYMBOLS : SYMBOLS + states] + 1e-3
    start = counts[-1] + 1e-3
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


class _Ids(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _number_words(id_type: pa.DataType, block_tokens: int):
    """Texts as blocks of word ids, each block with its own word list and training counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32

        def flush() -> pa.RecordBatch:
            tokens = np.concatenate(texts)
            lengths = np.array([len(t) for t in texts])
            learned = tokens[np.repeat(~np.array(held), lengths)]
            columns = [
                pa.array([block], pa.int64()),
                pa.array([ids], pa.list_(id_type)),
                pa.array([held], pa.list_(pa.bool_())),
                pa.array([lengths], pa.list_(pa.int64())),
                pa.array([tokens.tobytes()], pa.binary()),
                pa.array([list(words)], pa.list_(pa.binary())),
                pa.array([np.bincount(learned, minlength=len(words))], pa.list_(pa.int64())),
            ]
            return pa.record_batch(columns, ["block", "ids", "held", "lengths", "tokens", "words", "counts"])

        words, texts, ids, held, size = _Ids(), [], [], [], 0
        for batch in batches:
            for doc, text, out in zip(*(batch.column(c) for c in ("doc_id", "text", "held_out"))):
                own = (text.as_py() or b"").lower().split()
                texts.append(np.fromiter(map(words.__getitem__, own), np.int32, len(own)))
                ids.append(doc.as_py())
                held.append(out.as_py())
                size += len(own) + 1
                if size >= block_tokens:
                    yield flush()
                    block += 1
                    words, texts, ids, held, size = _Ids(), [], [], [], 0
        if texts:
            yield flush()

    return run


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training, by a checksum of its id; a null id trains."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def score_texts(docs: DataFrame, states: int = 8, passes: int = 6, seed: int = 42, block_tokens: int = 2_000_000) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability under smoothed word shares) and ``score`` (under the
    hidden Markov model).

    A null or empty text is just its end. Repeated rows are scored each and
    all counted in training. An empty table gives no rows; without any
    training text every word is unknown. Other columns are not read.
    """
    id_type, id_name = to_arrow_type(docs.schema["doc_id"].dataType), docs.schema["doc_id"].dataType.simpleString()
    blocks = materialize(
        docs.select(
            "doc_id", F.col("text").cast("binary").alias("text"), held_out(F.col("doc_id")).alias("held_out")
        ).mapInArrow(
            _number_words(id_type, block_tokens),
            f"block bigint, ids array<{id_name}>, held array<boolean>, lengths array<bigint>, tokens binary, "
            "words array<binary>, counts array<bigint>",
        ),
        "word-blocks",
        compression="zstd",
    )
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "block", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n")
    )
    vocabulary = materialize(listed.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    frequent = vocabulary.filter("n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT).select("word")
    own = {bytes(r["word"]): k + 1 for k, r in enumerate(frequent.collect())}
    ranks = docs.sparkSession.createDataFrame([*own.items()] or [(b"", 0)], "word binary, symbol int")
    by_ending = F.lit(1 + FREQUENT) + F.pmod(F.xxhash64(F.substring("word", -2, 2)), F.lit(CLASSES)).cast("int")
    named = vocabulary.join(F.broadcast(ranks), "word", "left").select(
        "word", "n", F.coalesce("symbol", by_ending).alias("symbol")
    )
    sums = named.groupBy("symbol").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("words")).collect()
    counts, kinds = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    for r in sums:
        counts[r["symbol"]], kinds[r["symbol"]] = r["n"], r["words"]
    counts[END] = blocks.agg(F.sum(F.size(F.filter("held", lambda h: ~h)))).first()[0] or 0
    kinds[END] = counts[END] > 0
    train_tokens, n_kinds = int(counts.sum()), int(kinds.sum())

    entry = F.struct("at", F.col("n").cast("long").alias("n"), "symbol")
    found = listed.drop("n").join(named, "word").groupBy("block").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    found = found.select("block", F.col("found.n").alias("n"), F.col("found.symbol").alias("symbol"))

    def to_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                col = {name: batch.column(name)[row] for name in batch.schema.names}
                n, kind = (
                    (col[c].values.to_numpy() if col[c].is_valid else np.zeros(0, np.int64)) for c in ("n", "symbol")
                )
                tokens = np.frombuffer(col["tokens"].as_py(), np.int32)
                lengths = col["lengths"].values.to_numpy() + 1
                ends = np.cumsum(lengths) - 1
                symbols, word = np.zeros(len(tokens) + len(lengths), np.uint16), np.ones(len(tokens) + len(lengths), bool)
                word[ends] = False
                symbols[word] = kind[tokens]
                seen = np.full(len(symbols), counts[END])
                seen[word] = n[tokens]
                share = np.zeros(len(symbols))
                rare = kind > FREQUENT
                inside = np.where(rare, np.log10((n + 1) / (counts[kind] + kinds[kind] + 1)), 0.0)
                share[word] = inside[tokens]
                starts = ends + 1 - lengths
                base = np.log10((seen + 1) / (train_tokens + n_kinds + 1))
                known, base, share = (np.add.reduceat(x, starts) for x in ((seen > 0).astype(np.int64), base, share))
                lists = [pa.array([x]) for x in (lengths, known, base, share)]
                ids = [pa.array([col[c].as_py()], batch.schema.field(c).type) for c in ("ids", "held")]
                yield pa.record_batch(
                    [*ids, *lists, pa.array([symbols.tobytes()], pa.binary())],
                    ["ids", "held", "lengths", "known", "base", "share", "symbols"],
                )

    texts = materialize(
        blocks.drop("words", "counts")
        .join(found, "block", "left")
        .mapInArrow(
            to_symbols,
            f"ids array<{id_name}>, held array<boolean>, lengths array<bigint>, known array<bigint>, "
            "base array<double>, share array<double>, symbols binary",
        ),
        "symbol-blocks",
        compression="zstd",
    )
    model = train(texts, counts, states, passes, seed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                col = {name: batch.column(name)[row] for name in batch.schema.names}
                lengths = col["lengths"].values.to_numpy()
                total = log_likelihood(model, np.frombuffer(col["symbols"].as_py(), np.uint16), lengths)
                total += col["share"].values.to_numpy()
                yield pa.record_batch(
                    [
                        pa.array(col["ids"].as_py(), id_type),
                        pa.array(col["held"].as_py(), pa.bool_()),
                        col["lengths"].values,
                        col["known"].values,
                        pa.array(np.full(len(lengths), train_tokens)),
                        col["base"].values,
                        pa.array(total),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return texts.mapInArrow(
        score,
        f"doc_id {id_name}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )


def train(texts: DataFrame, symbol_counts: np.ndarray, states: int, passes: int, seed: int, segment: int = 256) -> Model:
    """Fit the model to all training texts, ``passes`` times over.

    For training only, long texts are read in segments of ``segment`` tokens;
    every token counts in every pass. Each partition returns its expected
    counts, a table of fixed size, and Spark adds them up symbol by symbol.
    """
    model = first_model(symbol_counts, states, seed)
    prior = symbol_counts + 1.0
    prior /= prior.sum() / 100

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SYMBOLS + states + 1, states))
        for batch in batches:
            for lengths, held, symbols in zip(*(batch.column(c) for c in ("lengths", "held", "symbols"))):
                lengths, learn = lengths.values.to_numpy(), ~np.array(held.as_py(), bool)
                symbols = np.frombuffer(symbols.as_py(), np.uint16)[np.repeat(learn, lengths)]
                lengths = lengths[learn]
                parts = -(-lengths // segment)
                cut = np.full(parts.sum(), segment)
                cut[np.cumsum(parts) - 1] = lengths - (parts - 1) * segment
                run = np.cumsum(cut) // 500_000
                for k in np.unique(run):
                    first, last = np.searchsorted(run, [k, k + 1])
                    a = cut[:first].sum()
                    total += expected_counts(model, symbols[a : a + cut[first:last].sum()], cut[first:last])
        used = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["row", "counts"])

    for _ in range(passes):
        parts = texts.select("lengths", "held", "symbols").mapInArrow(count, "row bigint, counts array<double>")
        sums = parts.groupBy("row").agg(*[F.sum(F.col("counts")[k]).alias(f"s{k}") for k in range(states)])
        total = np.zeros((SYMBOLS + states + 1, states))
        for r in sums.collect():
            total[r["row"]] = r[1:]
        model = improved(total, prior)
    return model
