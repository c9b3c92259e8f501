"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
from array import array
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.rows import saved, small_batches, with_columns
from eventide.llm.wordblocks import BLOCK_BYTES, blocks

WORD = re.compile(r"[^\W\d_]+")
#: Feature weights of the field; names of features are hashed to them.
WEIGHTS = 1 << 18
#: Labelled texts of each class that training uses at most, and their greatest length.
SAMPLE, SAMPLE_CHARS = 1500, 20_000


def _features(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in range(3, min(9, len(word)) + 1))]


def _slots(word: str) -> list[int]:
    return [crc32(x.encode()) % WEIGHTS for x in _features(word)]


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once, as odds of the second of two states.

    ``scores`` holds the chains one after another: what a token adds for state 1. ``moves`` has the
    factors of passing from state to state. Returns each token's probability of state 1, and the
    forward and backward odds.
    """
    gain = np.exp(np.clip(scores, -30, 30))
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(steps), side="left")
    ahead, back = np.empty(len(scores)), np.empty(len(scores))
    odds = np.ones(len(sizes))
    for t in range(steps):
        at, o = starts[:live[t]] + t, odds[:live[t]]
        if t:
            o = (moves[0, 1] + moves[1, 1] * o) / (moves[0, 0] + moves[1, 0] * o)
        odds[:live[t]] = ahead[at] = gain[at] * o
    odds = np.ones(len(sizes))
    for t in range(steps - 1, -1, -1):
        at, o = starts[:live[t]] + t, odds[:live[t]]
        back[at] = o
        o = gain[at] * o
        odds[:live[t]] = (moves[1, 0] + moves[1, 1] * o) / (moves[0, 0] + moves[0, 1] * o)
    both = ahead * back
    return both / (1 + both), ahead, back


def label_tokens(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Word features that explain the toxic texts and are rare in clean ones, found greedily.

    Each step takes the feature in most toxic texts not yet explained twice over, less ten times its
    clean texts. The words that carry one are the labelled tokens.
    """
    features = lambda words: {f for w in set(words) for f in _features(w)}
    need = {n: 2 for n, bad in enumerate(toxic) if bad}
    where: dict[str, list[int]] = {}
    for n in need:
        for f in features(texts[n]):
            where.setdefault(f, []).append(n)
    least = max(2, len(need) // 200)
    where = {f: docs for f, docs in where.items() if len(docs) >= least}
    clean = Counter(f for words, bad in zip(texts, toxic) if not bad for f in features(words) if f in where)
    where = {f: docs for f, docs in where.items() if len(docs) - 10 * clean[f] >= least}
    found: set[str] = set()
    while where:
        gains = {f: sum(need[n] > 0 for n in docs) - 10 * clean[f] for f, docs in where.items()}
        # of features in the same texts, the longest says most about the word
        best = max(gains, key=lambda f: (gains[f], len(f), f))
        if gains[best] < least:
            break
        found.add(best)
        for n in where.pop(best):
            need[n] -= 1
        where = {f: docs for f, docs in where.items() if gains[f] >= least}
    return found


def train(texts: list[str], toxic: np.ndarray, rounds: int = 60) -> dict:
    """Weights of the field and of the document score, from texts with a label each."""
    words = [WORD.findall(x.lower()) for x in texts]
    model = {"weights": np.zeros(WEIGHTS, np.float32), "moves": np.ones((2, 2)), "doc": np.array([0.0, 0.0, -4.0])}
    toxic = np.asarray(toxic, bool)
    if not toxic.any() or toxic.all():
        model["doc"][2] = np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))
        return model
    seeds = label_tokens(words, toxic)
    vocabulary: dict[str, int] = {}
    ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for d in words for w in d], np.int64)
    lengths = np.array([len(d) for d in words], np.int64)
    flat, sizes = array("i"), array("i")
    for w in vocabulary:
        flat.extend(slots := _slots(w))
        sizes.append(len(slots))
    flat, word_of = np.array(flat), np.repeat(np.arange(len(sizes)), sizes)
    seed = np.array([any(f in seeds for f in _features(w)) for w in vocabulary], bool)
    truth = (seed[ids] & np.repeat(toxic, lengths)).astype(float)
    first = np.zeros(len(ids), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    pairs = np.flatnonzero(~first)
    seen = np.array([[((truth[pairs - 1] == a) & (truth[pairs] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    weights, moves = np.zeros(WEIGHTS), np.zeros((2, 2))
    squares = np.full(WEIGHTS, 1e-8)
    weight = lambda: np.bincount(word_of, weights[flat], len(vocabulary))[ids] - 3
    for _ in range(rounds):
        scores, factors = weight(), np.exp(moves)
        p, ahead, back = marginals(scores, lengths, factors)
        slope = np.bincount(flat, np.bincount(ids, truth - p, len(vocabulary))[word_of], WEIGHTS) - 0.01 * weights
        squares += slope ** 2
        weights += 0.5 * slope / np.sqrt(squares)
        a, o = ahead[pairs - 1], np.exp(np.clip(scores[pairs], -30, 30)) * back[pairs]
        joint = np.array([[np.full(len(a), factors[0, 0]), factors[0, 1] * o], [factors[1, 0] * a, factors[1, 1] * a * o]])
        expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        moves += np.clip((seen - expected) / (1 + seen.sum(axis=1, keepdims=True)), -0.2, 0.2)
        moves[0, 0] = 0
    model["weights"], model["moves"] = weights.astype(np.float32), np.exp(moves)
    facts = document_facts(marginals(weight(), lengths, model["moves"])[0], lengths)
    theta, balance = np.zeros(3), np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    for _ in range(30):
        p = 1 / (1 + np.exp(-facts @ theta))
        curve = (facts * (balance * p * (1 - p))[:, None]).T @ facts + 1e-4 * np.eye(3)
        theta += np.linalg.solve(curve, facts.T @ (balance * (toxic - p)) - 1e-4 * theta)
    model["doc"] = theta
    return model


def document_facts(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: logarithm of its expected toxic tokens, logarithm of its length, one."""
    ends = np.concatenate([[0.0], np.cumsum(p)])[np.concatenate([[0], np.cumsum(lengths)])]
    return np.stack([np.log(np.maximum(np.diff(ends), 0) + 0.05), np.log1p(lengths) / 10, np.ones(len(lengths))], axis=1)


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> dict:
    """A model from texts and their 0/1 labels, joined by ``id``; those without label or text are left out.

    Training takes at most ``SAMPLE`` texts of each class, of up to ``SAMPLE_CHARS`` characters, by the
    order of their hashes; equal texts count once. Without both classes every text scores the same.
    They are chosen by ids and hashes, so that only the chosen texts leave the documents.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumn("hash", F.xxhash64("text"))
    labels = labels.select(F.col(id).alias("id"), F.col(toxic).alias("toxic")).where(F.col("toxic").isin(0, 1))
    known = saved(docs.where(F.length("text") <= SAMPLE_CHARS).select("id", "hash").join(labels, "id")
                  .groupBy("toxic", "hash").agg(F.min("id").alias("id")), "labelled")
    clean, bad = (known.where(F.col("toxic") == n).orderBy("hash").limit(SAMPLE) for n in (0, 1))
    chosen = clean.union(bad)
    # at most 2 * SAMPLE ids; the rows are put in order again, so that training is repeatable
    sample = sorted({(r.toxic, r.hash, r.text) for r in docs.join(F.broadcast(chosen), ["id", "hash"]).collect()})
    return train([x for _, _, x in sample], np.array([label == 1 for label, _, _ in sample], bool))


def score(df: DataFrame, model: dict, text: str = "text", toxicity: str = "toxicity", spans: str = "toxic_spans") -> DataFrame:
    """``df`` with a score from 0 to 1 and the toxic spans (start, end in code points) of each whole text.

    The field gives each word its probability of being toxic; their sum over the document makes the
    score, and runs of words above one half are the spans. A null or empty text has no words and
    gets the score of one. Rows are kept; columns of the new names are replaced.
    """
    df = df.drop(toxicity, spans)
    small_batches(df)
    shared = df.sparkSession.sparkContext.broadcast(model)  # a megabyte of weights, whatever the corpus
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def scan(batches):
        weights, moves, doc = (shared.value[k] for k in ("weights", "moves", "doc"))
        class Scores(dict):
            def __missing__(self, word):
                value = self[word] = float(weights[_slots(word)].sum()) - 3
                return value

        known = Scores()
        # many texts at once, since the field goes through them side by side
        for _, rows in blocks(batches, text, BLOCK_BYTES):
            batch = rows.combine_chunks().to_batches()[0]
            texts = batch.column(text).to_pylist()
            parts = []
            for value in texts:
                words = WORD.findall(value.lower()) if value else []
                parts.append(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))
                if len(known) > 500_000:
                    known.clear()
            lengths = np.array([len(x) for x in parts], np.int64)
            p = marginals(np.concatenate(parts) if parts else np.empty(0), lengths, moves)[0]
            result = 1 / (1 + np.exp(-document_facts(p, lengths) @ doc))
            ends = np.cumsum(lengths)
            hot = np.concatenate([[0], np.cumsum(p > 0.5)])
            found: list[list[dict]] = [[] for _ in texts]
            for n in np.flatnonzero(hot[ends] > hot[ends - lengths]).tolist():
                tagged = p[ends[n] - lengths[n]:ends[n]] > 0.5
                before = False
                for m, bad in zip(WORD.finditer(texts[n]), tagged.tolist()):
                    if bad and before:
                        found[n][-1]["end"] = m.end()
                    elif bad:
                        found[n].append({"start": m.start(), "end": m.end()})
                    before = bad
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(result), pa.array(found, pa.list_(span))],
                                             names=[*batch.schema.names, toxicity, spans])

    return df.mapInArrow(scan, with_columns(df, f"`{toxicity}` double, `{spans}` array<struct<start:long,end:long>>"))
