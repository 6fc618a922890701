"""Likelihood of texts under a hidden Markov language model.

Each word is emitted by one of a few latent states that follow one another, so
the model can tell apart, for example, languages and registers. Every word has
emission probabilities of its own. They stay in a table keyed by word. Those of the
most frequent words, a bounded number, are sent to every task, and each block of
texts is joined with those of its other words. Baum-Welch counts are computed
for the blocks and summed; the exact likelihood of a text comes from the scaled
forward recursion. Words are known by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.texts import HashIndex, Shared, hash_words, in_fold, read_table, slices
from rookery.session import WorkTables

#: Latent states.
STATES = 4
#: Bytes of text in a block, which is joined with its words' emissions as a whole.
BLOCK_BYTES = 6 << 20
#: The most words whose emissions are sent to every task.
FREQUENT = 1 << 18
#: Baum-Welch rounds over the whole corpus, and those before on a few texts.
ROUNDS, FIRST_ROUNDS = 2, 15
#: Texts of the first rounds and bytes of each, which only give the later ones a starting point.
FIRST_TEXTS, FIRST_BYTES = 1_000, 4_096
#: Words whose transitions are multiplied before texts are put together.
SEGMENT = 64
#: Added to every count.
SMOOTHING = 0.1
#: Uses of a word that are assumed to follow the states' overall shares.
PRIOR = 1.0

#: Stands for the end of a text among the words' hashes.
END = np.uint64(0)


@dataclass
class Model:
    start: np.ndarray        # state
    steps: np.ndarray        # state, next state
    emissions: np.ndarray    # state, symbol


@dataclass
class Totals:
    """What all words' emission probabilities have in common."""

    start: np.ndarray   # state
    steps: np.ndarray   # state, next state
    shares: np.ndarray  # of each state in all places
    norms: np.ndarray   # sum of a state's weights over all words
    tokens: int
    distinct: int

    def unseen(self) -> np.ndarray:
        """Each state's probability of a word that training did not meet."""
        return self.shares * SMOOTHING / self.norms


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, most frequent first; all texts as places in them, each followed by END; where texts begin."""
    hashes, first = hash_words([t.lower() for t in texts])
    begins = first + np.arange(len(first))
    every = np.full(begins[-1], END, np.uint64)
    real = np.ones(len(every), bool)
    real[begins[1:] - 1] = False
    every[real] = hashes
    words, ids, times = np.unique(every, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return words[order], rank[ids], begins


def pack(numbers: np.ndarray) -> bytes:
    """Numbers compressed with the first bytes of all before the second ones; mostly small ones take little room."""
    data = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: pa.Buffer, kind: type) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    size, count = np.dtype(kind).itemsize, int.from_bytes(data[:8].to_pybytes(), "little")
    found = np.frombuffer(pa.decompress(data[8:], count * size, "zstd"), np.uint8)
    return np.ascontiguousarray(found.reshape(size, count).T).view(kind).reshape(count)


def write_blocks(texts: DataFrame, tables: WorkTables, name: str) -> DataFrame:
    """Blocks of encoded texts from the columns ``place`` and ``text`` (binary)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for part, raw in slices(batches, "text", BLOCK_BYTES):
            words, ids, begins = encode(raw)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([pack(part.column("place").to_numpy())]),
                 pa.array([words.view(np.int64)], pa.list_(pa.int64())), pa.array([pack(ids.astype(np.int32))]),
                 pa.array([pack(begins.astype(np.int64))])], ["block", "places", "words", "ids", "begins"])
            block += 1

    return tables.write(texts.mapInArrow(
        read, "block long, places binary, words array<long>, ids binary, begins binary"), name)


def frequent_uses(sums: DataFrame) -> int:
    """The uses from which on a word is frequent; at most ``FREQUENT`` words have as many."""
    least, words = 1 << 62, 0
    for row in sums.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        words += row["words"]
        if words > FREQUENT:
            break
        least = row["n"]
    return least


def with_emissions(blocks: DataFrame, sums: DataFrame, totals: Totals, schema: str,
                   work: Callable[[dict, Model, np.ndarray], pa.Table]) -> DataFrame:
    """Rows that ``work`` makes of each block, the model of its words, and their counts in training."""
    names = [f"s{k}" for k in range(len(totals.start))]
    uses = sum((F.col(n) for n in names), F.lit(PRIOR))
    table = sums.select("word", "n", *[
        ((F.col(n) + PRIOR * float(share)) / uses * (F.col("n") + SMOOTHING) / float(norm)).cast("float").alias(n)
        for n, share, norm in zip(names, totals.shares, totals.norms)])
    least = frequent_uses(sums)
    common = table.filter(F.col("n") >= least).toArrow()
    sent = Shared(blocks.sparkSession.sparkContext, (
        HashIndex(common.column("word").to_numpy().view(np.uint64)), common.column("n").to_numpy(),
        np.array([common.column(n).to_numpy() for n in names])))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value[0]
        for batch in batches:
            for block, words in zip(batch.column("block"), batch.column("words")):
                words = words.values.to_numpy()
                at = np.flatnonzero(index.find(words.view(np.uint64)) < 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), block.as_py())), pa.array(at.astype(np.int32)), pa.array(words[at])],
                    ["within", "at", "word"])

    found = (blocks.select("block", "words").mapInArrow(others, "within long, at int, word long")
             .join(table.filter(F.col("n") < least), "word").select("within", "at", "n", *names))

    def one(block: pa.Table, known: pa.Table) -> pa.Table:
        row = {c: block.column(c)[0] for c in block.column_names}
        data = {"words": row["words"].values.to_numpy().view(np.uint64)} | {
            c: unpack(row[c].as_buffer(), kind) for c, kind in
            (("places", np.int64), ("ids", np.int32), ("begins", np.int64))}
        emissions = np.repeat(totals.unseen()[:, None], len(data["words"]), 1)
        counts = np.zeros(len(data["words"]), np.int64)
        index, uses_of, emissions_of = sent.value
        place = index.find(data["words"])
        at, place = np.flatnonzero(place >= 0), place[place >= 0]
        emissions[:, at], counts[at] = emissions_of[:, place], uses_of[place]
        at = known.column("at").to_numpy()
        emissions[:, at] = [known.column(n).to_numpy() for n in names]
        counts[at] = known.column("n").to_numpy()
        return work(data, Model(totals.start, totals.steps, emissions), counts)

    return blocks.groupBy("block").cogroup(found.groupBy("within")).applyInArrow(one, schema)


def _segments(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place and length of every segment, and the text it belongs to."""
    sizes = np.diff(begins)
    counts = -(-sizes // SEGMENT)
    of = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    return begins[of] + place * SEGMENT, np.minimum(SEGMENT, sizes[of] - place * SEGMENT), of


def log10_likelihoods(model: Model, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Exact forward recursion for each text.

    The product of a segment's transition and emission matrices is computed for
    all segments at once; then each text's state runs through its own products.
    """
    k = len(model.start)
    first, length, of = _segments(begins)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(SEGMENT), "left")  # segments longer than t
    largest = model.emissions.max(0)
    scaled, log_largest = model.emissions / largest, np.log10(largest)
    product = np.zeros((k, k, len(first)))  # state before, state after, segment
    product[np.arange(k), np.arange(k)] = 1
    logs = np.zeros(len(first))
    onwards = np.ascontiguousarray(model.steps.T)
    for t in range(SEGMENT):
        n = active[t]
        if not n:
            break
        symbol = ids[first[:n] + t]
        emit = scaled.take(symbol, 1)
        logs[:n] += log_largest[symbol]
        for before in range(k):
            moved = onwards @ product[before, :, :n]
            moved *= emit
            product[before, :, :n] = moved
        if t % 8 == 7:
            size = product[:, :, :n].max((0, 1))
            product[:, :, :n] /= size
            logs[:n] += np.log10(size)
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    totals = np.bincount(of, logs[back], len(begins) - 1)
    product = np.ascontiguousarray(product.transpose(2, 0, 1))[back]
    counts = np.bincount(of, minlength=len(begins) - 1)
    at = np.cumsum(counts) - counts
    state = np.tile(model.start, (len(counts), 1))
    by_size = np.argsort(-counts, kind="stable")
    for step in range(counts.max(initial=0)):
        live = by_size[:np.searchsorted(-counts[by_size], -step, "left")]
        moved = np.einsum("ni,nij->nj", state[live], product[at[live] + step])
        size = moved.sum(1)
        state[live] = moved / size[:, None]
        totals[live] += np.log10(size)
    return totals


def expected_counts(model: Model, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts: starts, transitions, and each place's states.

    A segment counts as a sequence of its own.
    """
    k = len(model.start)
    first, length, _ = _segments(begins)
    first = first[np.argsort(-length, kind="stable")]
    active = np.searchsorted(np.sort(-length), -np.arange(SEGMENT), "left")
    scaled = model.emissions / model.emissions.max(0)
    onwards = np.ascontiguousarray(model.steps.T)
    start = np.repeat(model.start[:, None], len(first), 1)
    forward, emits, state = [], [], start
    for t in range(SEGMENT):
        n = active[t]
        if not n:
            break
        emits.append(scaled.take(ids[first[:n] + t], 1))
        state = onwards @ state[:, :n]
        state *= emits[t]
        state /= state.sum(0)
        forward.append(state)
    starts, steps, places = np.zeros(k), np.zeros((k, k)), np.zeros((k, len(ids)))
    after = np.ones((k, 0))
    for t in range(len(forward) - 1, -1, -1):
        n = forward[t].shape[1]
        later = np.ones((k, n))
        later[:, :after.shape[1]] = after
        here = forward[t] * later
        here /= here.sum(0)
        places[:, first[:n] + t] = here
        later *= emits[t]
        before = (forward[t - 1] if t else start)[:, :n]
        after = model.steps @ later
        weighted = before * after
        size = weighted.sum(0)
        steps += (before / size) @ later.T * model.steps
        if not t:
            starts += (weighted / size).sum(1)
        after /= after.max(0)
    return starts, steps, places


def add_emissions(emitted: np.ndarray, ids: np.ndarray, places: np.ndarray) -> None:
    """Adds each place's states to its symbol's row in ``emitted`` (state, symbol)."""
    for state, mine in zip(emitted, places):
        state += np.bincount(ids, mine, len(state))


def transitions(starts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and transition probabilities from summed counts."""
    return (starts + 1) / (starts + 1).sum(), (steps + 1) / (steps + 1).sum(1, keepdims=True)


def reestimate(starts: np.ndarray, steps: np.ndarray, emitted: np.ndarray, counts: np.ndarray) -> Model:
    """Parameters from summed counts.

    How a word's uses divide among the states is drawn towards the states'
    overall shares, the more so the rarer the word; how frequent the word is
    comes from ``counts``.
    """
    shares = (emitted.sum(1) + 1) / (emitted.sum(1) + 1).sum()
    divided = (emitted + PRIOR * shares[:, None]) / (emitted.sum(0) + PRIOR)
    emissions = divided * (counts + SMOOTHING)
    return Model(*transitions(starts, steps), emissions / emissions.sum(1, keepdims=True))


def summed(sums: DataFrame, starts: np.ndarray, steps: np.ndarray) -> Totals:
    """The same parameters as ``reestimate``, for counts in a table (word, n, s0, s1, ...)."""
    names = [f"s{k}" for k in range(len(starts))]
    weight = (F.col("n") + SMOOTHING) / sum((F.col(n) for n in names), F.lit(PRIOR))
    row = sums.agg(F.sum("n"), F.count("*"), F.sum(weight), *[F.sum(n) for n in names],
                   *[F.sum(weight * F.col(n)) for n in names]).first()
    tokens, distinct, weights, *rest = (x or 0 for x in row)
    emitted, own = np.array(rest, np.float64).reshape(2, -1)
    shares = (emitted + 1) / (emitted + 1).sum()
    # One unseen word has its place beside the known ones.
    return Totals(*transitions(starts, steps), shares, own + shares * (PRIOR * weights + SMOOTHING), tokens, distinct)


def first_counts(texts: list[bytes], states: int,
                 seed: int = 9) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A starting point: words, starts, transitions and emission counts, from random ones improved on a few texts."""
    rng = np.random.default_rng(seed)
    words, ids, begins = encode(texts)
    counts = np.bincount(ids, minlength=len(words))
    emissions = (counts + SMOOTHING) * rng.uniform(0.5, 1.5, (states, len(words)))
    steps = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = Model(np.full(states, 1 / states), steps, emissions / emissions.sum(1, keepdims=True))
    for _ in range(FIRST_ROUNDS):
        starts, moves, places = expected_counts(model, ids, begins)
        emitted = np.zeros(emissions.shape)
        add_emissions(emitted, ids, places)
        model = reestimate(starts, moves, emitted, counts)
    return words, starts, moves, emitted


def train(texts: DataFrame, states: int = STATES, tables: WorkTables | None = None) -> tuple[DataFrame, Totals]:
    """Baum-Welch over all texts in the binary column ``text``.

    Each round reads every text once. The result is a table (word, n, s0, s1,
    ...) of every word's uses, in all and in each state, and what the words
    have in common. Only sums over all words and the most frequent words reach the
    driver. ``tables`` writes the tables between steps.
    """
    spark = texts.sparkSession
    tables = tables or WorkTables(spark)
    names = [f"s{k}" for k in range(states)]
    drawn = texts.select(F.substring("text", 1, FIRST_BYTES).alias("text"), F.xxhash64("text").alias("draw"))
    # Every task sends its first rows to the driver, so only their numbers are compared at first.
    last = max((r["draw"] for r in drawn.select("draw").orderBy("draw").limit(FIRST_TEXTS).collect()), default=0)
    few = [bytes(r["text"]) for r in drawn.filter(F.col("draw") <= last).orderBy("draw").limit(FIRST_TEXTS).collect()]
    blocks = write_blocks(texts.select(F.lit(0).cast("long").alias("place"), "text"), tables, "training-texts")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, ids in zip(batch.column("words"), batch.column("ids")):
                times = np.bincount(unpack(ids.as_buffer(), np.int32), minlength=len(words))
                yield pa.RecordBatch.from_arrays([words.values, pa.array(times)], ["word", "n"])

    counts = (blocks.select("words", "ids").mapInArrow(count_words, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")))
    words, starts, steps, emitted = first_counts(few, states)
    begun = spark.createDataFrame(pa.table([pa.array(words.view(np.int64)), *map(pa.array, emitted)], ["word", *names]))
    sums = tables.write(counts.join(begun, "word", "left").select(
        "word", "n", *[F.coalesce(n, F.lit(0.0)).cast("float").alias(n) for n in names]), "word-states")
    totals = summed(sums, starts, steps)

    def count(block: dict, model: Model, _: np.ndarray) -> pa.Table:
        starts, steps, places = expected_counts(model, block["ids"], block["begins"])
        emitted = np.zeros(model.emissions.shape)
        add_emissions(emitted, block["ids"], places)
        # Starts and transitions travel as words of another kind. A word's other uses are in the last state.
        moves = np.concatenate([starts, steps.ravel()])
        more = len(moves)
        return pa.table(
            [pa.array(np.repeat([1, 0], [more, len(block["words"])]).astype(np.int32)),
             pa.array(np.concatenate([np.arange(more), block["words"].view(np.int64)])),
             pa.array(np.concatenate([np.zeros(more, np.int64), np.bincount(block["ids"], minlength=len(block["words"]))])),
             *[pa.array(np.concatenate([moves, e]).astype(np.float32)) for e in emitted[:-1]]],
            ["kind", "word", "n", *names[:-1]])

    schema = "kind int, word long, n long, " + ", ".join(f"{n} float" for n in names[:-1])
    rest = F.greatest(F.col("n") - sum(F.col(n) for n in names[:-1]), F.lit(0.0))
    for _ in range(ROUNDS):
        found = with_emissions(blocks, sums, totals, schema, count)
        found = found.groupBy("kind", "word").agg(*[F.sum(c).alias(c) for c in ("n", *names[:-1])])
        found = tables.write(found.select(
            "kind", "word", "n", *[F.col(n).cast("float") for n in names[:-1]], rest.cast("float").alias(names[-1])), "word-states")
        moves = np.zeros((states + 1) * states)
        for r in found.filter("kind = 1").collect():
            moves[r["word"]] = r[names[0]]
        moves = moves.reshape(-1, states)
        sums = found.filter("kind = 0").drop("kind")
        totals = summed(sums, moves[0], moves[1:].T)
    tables.remove("training-texts")
    return sums, totals


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Adds each text's log-likelihood to every row, learned from ``training``.

    Tokens are lower-cased runs without white space, then one end. Added are
    ``n_tokens``, ``n_known`` (tokens that the training texts hold),
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score``
    (the hidden Markov model), both as base-10 logarithms. A missing text is
    empty and has only its end. Without training texts every token is unknown.
    Existing columns of these names are replaced.
    """
    def binary(column: str):
        return F.encode(F.coalesce(F.col(column), F.lit("")), "utf-8").alias("text")

    tables = WorkTables(docs.sparkSession)
    sums, totals = train(training.select(binary(f"`{text}`")), tables=tables)
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    # Written with their numbers, by which the scores find their rows again.
    rows = tables.write(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"),
                                   F.monotonically_increasing_id().alias("place")), "numbered-texts")
    blocks = write_blocks(rows.select("place", binary(f"row.`{text}`")), tables, "encoded-texts")

    def score(block: dict, model: Model, counts: np.ndarray) -> pa.Table:
        ids, begins = block["ids"], block["begins"]
        base = np.log10((counts + SMOOTHING) / (totals.tokens + SMOOTHING * (totals.distinct + 1)))
        return pa.table(
            [pa.array(block["places"]), pa.array(np.diff(begins)),
             pa.array(np.add.reduceat((counts > 0)[ids].astype(np.int64), begins[:-1])),
             pa.array(np.add.reduceat(base[ids], begins[:-1])), pa.array(log10_likelihoods(model, ids, begins))],
            ["place", "n_tokens", "n_known", "base_score", "score"])

    scored = with_emissions(
        blocks, sums, totals, "place long, n_tokens long, n_known long, base_score double, score double", score)
    return rows.join(scored, "place").select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in added], "n_tokens", "n_known",
        F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def likelihood_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log-likelihood, learned from nine tenths of the documents."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 10)
    return score_texts(documents, documents.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
