"""Log-likelihood of whole texts under a small gated recurrent language model trained here."""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.rows import with_columns
from eventide.llm.wordblocks import BLOCK_BYTES, CodedTexts, codes_of, thaw
from eventide.session import scratch_path

#: The most frequent words, which the network tells apart; others share a symbol for each class.
FREQUENT = 2000
#: Word classes. A word's class follows from its ending, so unseen words have one too.
CLASSES = 64
HIDDEN = 24
#: Steps of backpropagation, stretches of text read side by side, and symbols of a piece of training text.
WINDOW, LANES, PIECE = 24, 256, 250_000
#: Times that the weights of all tasks are averaged in one pass over the training texts.
ROUNDS = 8


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """What stands between ASCII white space, A-Z in lower case, and the bounds of the texts in it."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.ascii_split_whitespace(texts)
    sizes = np.where(pc.binary_length(texts).to_numpy() > 0, words.value_lengths().to_numpy(), 0)
    words = words.flatten()
    # an empty text is cut into one empty word
    return words.filter(pc.greater(pc.binary_length(words), 0)), np.cumsum([0, *sizes.tolist()])


def class_of(word: bytes) -> int:
    return crc32(word[-3:]) % CLASSES


def classes_of(words: pa.Array) -> np.ndarray:
    endings = pc.binary_slice(words.cast(pa.binary()), -3, None).dictionary_encode()
    return np.array([class_of(x) for x in endings.dictionary.to_pylist()], np.int64)[endings.indices.to_numpy()]


@dataclass
class Vocabulary:
    """Counts of the training words: tokens, distinct ones, and symbols of the network.

    Symbols of one class stand together, first the one for its rare words. The last is a text's end.
    """

    tokens: int
    distinct: int
    texts: int
    symbols: dict[bytes, int]
    starts: np.ndarray
    rare: np.ndarray

    @property
    def total(self) -> float:
        """What smoothed counts add up to: half an occurrence more for each word and for an unseen one."""
        return self.tokens + 0.5 * (self.distinct + 1)

    def symbols_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each word, and whether it is its own."""
        known = pa.array(list(self.symbols), pa.binary())
        at = pc.fill_null(pc.index_in(words.cast(pa.binary()), value_set=known), len(known)).to_numpy()
        own = np.array([*self.symbols.values(), -1], np.int64)[at]
        return np.where(own < 0, self.starts[classes_of(words)], own), own >= 0


def _totals(tables: list[pa.Table]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a bucket, their counts, and the number of its word for each row."""
    rows = pa.concat_tables(tables)
    coded = pc.dictionary_encode(rows.column("word").combine_chunks())
    coded = pa.concat_arrays(coded.chunks) if isinstance(coded, pa.ChunkedArray) else coded
    codes = coded.indices.to_numpy()
    return coded.dictionary, np.bincount(codes, rows.column("n").to_numpy(), len(coded.dictionary)).astype(np.int64), codes


def vocabulary(df: DataFrame, coded: CodedTexts, train: str) -> Vocabulary:
    """Word counts over all rows of ``df`` whose column ``train`` is true, from its coded texts."""
    # frequent words fall evenly on the buckets, so each sends four times its share
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = min(FREQUENT, 20 + 4 * FREQUENT // buckets)

    def summary(tables):
        words, counts, _ = _totals(tables)
        seen = np.flatnonzero(counts)
        of = classes_of(words)[seen]
        top = seen[np.argsort(-counts[seen], kind="stable")[:most]]
        sums = [np.bincount(of, x, CLASSES).astype(np.int64) for x in (counts[seen], np.ones(len(seen)))]
        none = np.zeros(len(top), np.int64)
        return pa.table({"word": pa.array(words.take(pa.array(top)).to_pylist() + [None] * CLASSES, pa.binary()),
                         "n": np.concatenate([counts[top], sums[0]]), "class": np.concatenate([none, np.arange(CLASSES)]),
                         "distinct": np.concatenate([none, sums[1]])})

    found = coded.summarise_words(summary, "word binary, n long, class long, distinct long").persist()
    top = found.where("word is not null").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    sums = {r["class"]: r for r in found.where("word is null").groupBy("class").agg(
        F.sum("n").alias("n"), F.sum("distinct").alias("distinct")).collect()}
    found.unpersist()
    texts = df.where(F.col(train)).count()
    members: list[list] = [[] for _ in range(CLASSES)]
    for r in top:
        members[class_of(bytes(r.word))].append(r)
    symbols, starts, rare = {}, [0], np.zeros(CLASSES)
    for n, rows in enumerate(members):
        symbols |= {bytes(r.word): starts[-1] + 1 + i for i, r in enumerate(rows)}
        starts.append(starts[-1] + 1 + len(rows))
        count, distinct = (sums[n].n, sums[n].distinct) if n in sums else (0, 0)
        rare[n] = count - sum(r.n for r in rows) + 0.5 * (distinct - len(rows)) + 0.5
    return Vocabulary(sum(r.n for r in sums.values()) + texts, sum(r.distinct for r in sums.values()) + (texts > 0), texts,
                      symbols, np.array([*starts, starts[-1] + 1]), rare)


def _softmax(weights: np.ndarray, states: np.ndarray, targets: np.ndarray, large: bool, grads: np.ndarray | None):
    """Natural log-probabilities of the targets; with ``grads``, to which it adds, also the slope by the states."""
    odds = weights @ states.T  # a column for each target, so that sums over symbols run over whole rows
    if large:  # powers could overflow
        odds -= odds.max(axis=0)
    at = targets, np.arange(len(targets))
    out = odds[at]
    np.exp(odds, out=odds)
    total = np.add.reduce(odds, axis=0)
    out -= np.log(total)
    if grads is None:
        return out, None
    odds[at] -= total
    total = total[:, None]
    grads += odds @ (states / total)
    slope = odds.T @ weights
    slope /= total
    return out, slope


class Network:
    """A gated recurrent layer and a softmax factored into class, then word of that class.

    States end in a one, which makes the last column of the softmax weights their bias.
    """

    def __init__(self, starts: np.ndarray, seed: int = 5):
        rng, size = np.random.default_rng(seed), int(starts[-1])
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        split = lambda w: np.stack(np.split(w, w.shape[1] // HIDDEN, axis=1))
        biased = lambda w: np.pad(w, ((0, 0), (0, 1)))
        self.starts = starts
        self.of = np.repeat(np.arange(len(starts) - 1, dtype=np.int16), np.diff(starts))
        # of the inputs: for the update gate, the reset gate and the new state
        self.p = {"x": split(draw(size, 3 * HIDDEN)), "u": split(draw(HIDDEN, 2 * HIDDEN)), "v": draw(HIDDEN, HIDDEN),
                  "c": biased(draw(HIDDEN, len(starts) - 1).T), "w": biased(draw(size, HIDDEN))}

    def read(self, symbols: np.ndarray, cuts: list[int], h: np.ndarray):
        """The states after each symbol, and the gates and new states that led to them.

        Each step reads the symbols between two ``cuts``, one in each lane; the last lanes may end before others.
        """
        inputs = np.take(self.p["x"], symbols, axis=1)
        states = np.empty((len(symbols), HIDDEN), np.float32)
        u, v = self.p["u"], self.p["v"]
        for a, b in zip(cuts, cuts[1:]):
            h, gates, new, after = h[:b - a], inputs[:2, a:b], inputs[2, a:b], states[a:b]
            gates += h @ u
            gates *= 0.5  # the logistic function by way of tanh
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new += (gates[1] * h) @ v
            np.tanh(new, out=new)
            np.subtract(new, h, out=after)
            after *= gates[0]
            after += h
            h = after
        return states, inputs

    def output(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None):
        """Natural log-probabilities of the targets; with ``grads``, to which it adds, also the slope by the states."""
        c, w = self.p["c"], self.p["w"]
        large = max(np.abs(c).sum(axis=1).max(), np.abs(w).sum(axis=1).max()) > 60
        order = np.argsort(self.of[targets], kind="stable")
        biased = np.ones((len(order), HIDDEN + 1), np.float32)
        biased[:, :HIDDEN] = states[order]
        targets = targets[order]
        of = self.of[targets]
        out, slope = np.empty(len(order), np.float32), None if grads is None else np.empty_like(biased)
        for a in range(0, len(order), 512):  # what fits the cache
            some = slice(a, a + 512)
            out[some], back = _softmax(c, biased[some], of[some], large, grads and grads["c"])
            if grads:
                slope[some] = back
        bounds = np.searchsorted(of, np.arange(len(self.starts))).tolist()
        for a, b, lo, hi in zip(bounds, bounds[1:], self.starts.tolist(), self.starts[1:].tolist()):
            if a == b or hi - lo == 1:
                continue
            found, back = _softmax(w[lo:hi], biased[a:b], targets[a:b] - lo, large, grads and grads["w"][lo:hi])
            out[a:b] += found
            if grads:
                slope[a:b] += back
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return out[place], None if grads is None else slope[place, :HIDDEN]

    def train(self, streams: Iterable[np.ndarray], rate: float) -> int:
        """Truncated backpropagation through windows of streams of symbols; returns how many it read.

        A stream is read in lanes side by side, which together cover all of it. Their states pass from
        one window to the next.
        """
        # all weights stand in one array, so that a step of Adam is a few operations
        ends = np.cumsum([0, *(w.size for w in self.p.values())])
        parts = lambda whole: {k: whole[a:b].reshape(w.shape) for (k, w), a, b in zip(self.p.items(), ends, ends[1:])}
        weights = np.concatenate([w.ravel() for w in self.p.values()])
        slopes, first, second = (np.zeros_like(weights) for _ in range(3))
        self.p, grads = parts(weights), parts(slopes)
        done = read = 0
        for stream in streams:
            lanes = min(LANES, max(1, len(stream) // (40 * WINDOW)))
            steps = -(-(len(stream) - 1) // lanes)
            starts = np.minimum(np.arange(lanes) * steps, len(stream) - 1 - steps)
            grid = stream[starts + np.arange(steps + 1)[:, None]].astype(np.int64)
            h = np.zeros((lanes, HIDDEN), np.float32)
            read += len(stream) - 1
            for begin in range(0, steps, WINDOW):
                window = grid[begin:begin + WINDOW + 1]
                slopes[:] = 0
                h = self._slopes(window, h, grads)
                done += 1
                slopes *= 50 / window[1:].size
                for a in range(0, len(weights), 1 << 14):  # Adam, by parts that fit the cache
                    own = slice(a, a + (1 << 14))
                    g, m, v = np.clip(slopes[own], -5, 5), first[own], second[own]
                    m += 0.1 * (g - m)
                    g *= g
                    g -= v
                    g *= 0.001
                    v += g
                    np.multiply(v, 1 / (1 - 0.999 ** done), out=g)
                    np.sqrt(g, out=g)
                    g += 1e-6
                    np.divide(m, g, out=g)
                    g *= rate / (1 - 0.9 ** done)
                    weights[own] -= g
        return read

    def _slopes(self, symbols: np.ndarray, h: np.ndarray, grads: dict) -> np.ndarray:
        """The state after a window; adds the slopes of its loss by all weights to ``grads``."""
        lanes, seen = len(h), symbols[:-1].ravel()
        cuts = list(range(0, seen.size + 1, lanes))
        states, inputs = self.read(seen, cuts, h)
        _, slopes = self.output(states, symbols[1:].ravel(), grads)
        before, held = np.concatenate([h, states[:-lanes]]), np.empty_like(states)
        u, v = self.p["u"].transpose(0, 2, 1), self.p["v"].T
        back = np.zeros_like(h)
        for a, b in zip(cuts[-2::-1], cuts[:0:-1]):
            h, (update, reset, new) = before[a:b], inputs[:, a:b]  # each gives way to its slope
            back += slopes[a:b]
            own = back * update
            back -= own
            change = new - h
            new *= new
            np.subtract(1, new, out=new)
            new *= own
            np.subtract(1, update, out=update)
            update *= own
            update *= change
            passed = new @ v
            passed *= reset
            back += passed
            np.multiply(reset, h, out=held[a:b])
            np.subtract(1, reset, out=reset)
            reset *= passed
            reset *= h
            back += update @ u[0]
            back += reset @ u[1]
        grads["u"] += before.T @ inputs[:2]
        grads["v"] += held.T @ inputs[2]
        order = np.argsort(seen.astype(np.int16), kind="stable")
        found, starts = np.unique(seen[order], return_index=True)
        pairs = np.take(inputs, order, axis=1).view(np.complex64)  # two numbers are added at once
        grads["x"][:, found] = np.add.reduceat(pairs, starts, axis=1).view(np.float32)
        return states[-lanes:]

    def score(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log-probability of each symbol of many texts, each read from its start to the end symbol, its last.

        Texts go side by side, longest first. Their states pass from one stretch of steps to the next.
        """
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = bounds[:-1][order], lengths[order]
        steps = int(sizes[0]) if len(sizes) else 0
        live = np.searchsorted(-sizes, -np.arange(steps), side="left").tolist()
        out = np.empty(len(symbols))
        h = np.zeros((len(sizes), HIDDEN), np.float32)
        places, cuts = [], [0]
        for t, lanes in enumerate(live):
            places.append(starts[:lanes] + t)
            cuts.append(cuts[-1] + lanes)
            if cuts[-1] > 6000 or t == steps - 1:
                at = np.concatenate(places)
                states, _ = self.read(symbols[at - 1], cuts, h)  # an end stands before each text, also before the first
                out[at] = self.output(states, symbols[at])[0]
                h = states[cuts[-2]:]
                places, cuts = [], [0]
        return out


def _pieces(coded: CodedTexts, known: Vocabulary) -> DataFrame:
    """(round, symbols): the counted texts of each block as symbols one after another, in pieces of one size, dealt to the rounds."""
    session = coded.df.sparkSession
    shared = session.sparkContext.broadcast(known)

    def encode(batches):
        known = shared.value
        end = int(known.starts[-1]) - 1
        for batch in batches:
            for block, words, texts in zip(*batch.columns):
                symbols, _ = known.symbols_of(thaw(words).column("word").combine_chunks())
                texts = thaw(texts)
                codes, ends = codes_of(texts.filter(texts.column("counted")))
                found = np.concatenate([[end], np.insert(symbols[codes], ends[1:], end)]).astype(np.int16)
                cuts = [*range(0, len(found) - 1, PIECE), len(found) - 1]
                first = (block.as_py() >> 32) + (block.as_py() & 0xffffffff)
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):  # the last symbol is also what the next piece starts from
                    yield pa.RecordBatch.from_arrays([pa.array([(first + n) % ROUNDS], pa.int32()), pa.array([found[a:b + 1].tobytes()], pa.binary())],
                                                     names=["round", "symbols"])

    schema = "round int, symbols binary"
    path = scratch_path(session, "symbols")
    coded.texts.mapInArrow(encode, schema).write.partitionBy("round").parquet(path)
    return session.read.schema(schema).parquet(path)


def fit(coded: CodedTexts, known: Vocabulary, rate: float = 0.01, passes: int = 1) -> Network:
    """A network trained on every counted text, ``passes`` times.

    In each round all tasks start from the same weights, and each trains on its share of the round's
    texts. The next round starts from their mean, weighted by the symbols read. Sums are of whole
    numbers, so that the order in which tasks end does not matter.
    """
    network = Network(known.starts)
    if not known.texts:
        return network
    pieces, context = _pieces(coded, known), coded.df.sparkSession.sparkContext
    rounds = sorted(r["round"] for r in pieces.select("round").distinct().collect()) * passes
    unit = 1 << 16

    def round_of(shared, rate):
        def learn(batches):
            own = copy(shared.value)  # a later task in this process starts from the same weights
            read = own.train((np.frombuffer(x.as_buffer(), np.int16) for batch in batches for x in batch.column(0)), rate)
            if read:
                sums = [np.rint(w.ravel().astype(float) * read * unit).astype(np.int64) for w in own.p.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(own.p)), pa.array([read] * len(sums)), pa.array([x.tobytes() for x in sums], pa.binary())],
                    names=["name", "read", "sums"])
        return learn

    def add(batches):
        found: dict = {}
        for batch in batches:
            for name, read, sums in zip(*(batch.column(k) for k in ("name", "read", "sums"))):
                n, total = found.get(name.as_py(), (0, 0))
                found[name.as_py()] = n + read.as_py(), total + np.frombuffer(sums.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([n for n, _ in found.values()], pa.int64()),
             pa.array([x.tobytes() for _, x in found.values()], pa.binary())], names=["name", "read", "sums"])

    schema = "name string, read long, sums binary"
    for done, number in enumerate(rounds):
        shared = context.broadcast(network)
        learn = round_of(shared, rate * (1 - 0.9 * done / len(rounds)))
        found = pieces.where(F.col("round") == number).select("symbols").mapInArrow(learn, schema)
        for r in found.repartition(len(network.p), "name").mapInArrow(add, schema).collect():
            mean = np.frombuffer(r.sums, np.int64) / (r.read * unit)
            network.p[r.name] = mean.reshape(network.p[r.name].shape).astype(np.float32)
        shared.unpersist()
    return network


def score_texts(df: DataFrame, train: str, text: str = "text", passes: int = 1) -> DataFrame:
    """``df`` with log10 probabilities of each whole text under the model and under word counts.

    New columns: ``n_tokens``, words and one end; ``n_known``, those seen in training;
    ``train_tokens``; ``base_score``, by smoothed word counts; ``score``, by the network. It predicts
    a word's class from its ending, then the word; a word beyond the ``FREQUENT`` ones shares its
    class's symbol in proportion to its smoothed count. Both the counts and the network's weights are
    learned from all rows whose boolean column ``train`` is true, the weights in ``passes`` over their texts. A null or empty text is its end alone.
    A null in ``train`` is false. Without training rows every word has the same count, none.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    df = df.drop(*new).withColumn(train, F.coalesce(F.col(train), F.lit(False)))
    coded = CodedTexts(df, text, words_of, train, 2 * BLOCK_BYTES)
    known = vocabulary(df, coded, train)
    network = fit(coded, known, passes=passes)
    shared = df.sparkSession.sparkContext.broadcast((known, network))  # a few hundred kilobytes

    def resolve(asked):
        words, counts, codes = _totals(asked)
        known, _ = shared.value
        ends = np.cumsum([0, *(x.num_rows for x in asked)])
        symbol, own = known.symbols_of(words)
        found = pa.table({"c": counts, "symbol": symbol.astype(np.int16), "own": own})
        return [found.take(pa.array(codes[a:b])) for a, b in zip(ends, ends[1:])]

    def annotate(rows, found, codes, bounds):
        known, network = shared.value
        end = int(known.starts[-1]) - 1
        count = np.append(found.column("c").to_numpy(), known.texts)
        symbol = np.append(found.column("symbol").to_numpy(), end).astype(np.int64)
        # a word without a symbol of its own has a share of its class's
        rare = np.append(~found.column("own").to_numpy(), False)
        share = np.zeros(len(symbol))
        share[rare] = np.log10((count[rare] + 0.5) / known.rare[network.of[symbol[rare]]])
        # each text's end goes behind its words
        codes = np.insert(codes.astype(np.int64), bounds[1:], len(symbol) - 1)
        bounds = bounds + np.arange(len(bounds))
        sums = lambda x: np.add.reduceat(x, bounds[:-1]) if len(bounds) > 1 else x[:0]
        size = np.diff(bounds)
        base = sums(np.log10(count + 0.5)[codes]) - size * np.log10(known.total)
        model = sums(network.score(symbol[codes], bounds) / np.log(10) + share[codes])
        for name, values in zip(new, (size, sums((count > 0)[codes].astype(np.int64)), np.full(len(size), known.tokens), base, model)):
            rows = rows.append_column(name, pa.array(values))
        return rows

    schema = with_columns(df, "n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return coded.annotate(resolve, annotate, schema)
