"""Removing long byte strings that a corpus holds more than once, as a suffix array would find them.

All suffixes are grouped by their first ``length`` bytes, never further, in passes from coarse to fine
as in a most-significant-digit radix sort. A window's first digit is the short string in it that has
the smallest hash; equal windows have it in common. Neighbouring windows with one digit form a run. Where
all runs of a digit are the same string, that settles their windows: they occur again if the run does.
Only the windows of other runs go on to the pass that compares whole windows, and of equal runs only
one. Groups of two or more are the repeats.

Hashes of 64 bits stand for the strings. Blocks of documents ask about each distinct hash once, and
are answered with a bit, so neither a passage that every document holds nor a group of copies
is a burden to one task. The source must return the same rows in the same partitions when it is read
twice, as files do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.rows import small_batches, with_columns
from eventide.llm.wordblocks import BLOCK_BYTES, blocks, freeze, thaw

#: Bytes of the first pass's digit.
DIGIT = 32
#: Bytes hashed in one go; a longer text is hashed whole.
CHUNK = 1 << 20

BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)


class _Powers:
    """Powers of the hash's base and of its inverse modulo 2 ** 64."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK + 1)
            cls.up, cls.down = (np.multiply.accumulate(np.array([1] + [x] * (size - 1), np.uint64))
                                for x in (BASE, pow(BASE, -1, 1 << 64)))
        return cls.up[:n], cls.down[:n]


class Chunk:
    """Some texts end to end, with hashes of the windows that lie within one of them."""

    def __init__(self, texts: list[bytes], length: int):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.length = length
        up, self.down = _Powers.upto(len(self.data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[self.data] * up[:-1])])
        windows = max(0, len(self.data) - length + 1)
        self.whole = np.ones(windows, bool)
        for end in self.bounds[1:-1].tolist():
            self.whole[max(0, end - length + 1):end] = False

    def hashes(self, size: int, at=slice(None)) -> np.ndarray:
        """Hashes of the strings of ``size`` bytes at all places, or at some."""
        return _mixed((self.sums[size:][at] - self.sums[:-size][at]) * self.down[:len(self.sums) - size][at])

    def runs(self) -> Runs:
        """Runs of neighbouring windows that share their smallest digit."""
        if not self.whole.any():
            none = np.empty(0, np.int64)
            return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool))
        every, wide = self.hashes(DIGIT), self.length - DIGIT + 1
        least = np.where(self.whole, _slide(np.minimum, every, wide), np.uint64(0))
        starts = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
        sizes = np.diff(np.append(starts, len(least)))
        starts, sizes = starts[least[starts] > 0], sizes[least[starts] > 0]
        # where a digit stands that some window has as smallest; periodic text has several in a run
        edge = np.zeros(wide - 1, np.uint64)
        at = np.flatnonzero(_slide(np.maximum, np.concatenate([edge, least, edge]), wide) == every)
        of = np.searchsorted(self.bounds, at, side="right")
        first = np.concatenate([[0], np.flatnonzero((np.diff(every[at]) != 0) | (np.diff(of) != 0)) + 1])
        several = np.diff(np.append(first, len(at))) > 1
        return Runs(starts, sizes, least[starts], _mixed((self.sums[starts + sizes + self.length - 1] - self.sums[starts]) * self.down[starts]), several)


class Runs(NamedTuple):
    """First windows, numbers of windows, digits, hashes of the whole strings; digits that stand twice."""

    starts: np.ndarray
    sizes: np.ndarray
    digits: np.ndarray
    strings: np.ndarray
    several: np.ndarray

    def windows(self, which: np.ndarray) -> np.ndarray:
        """The places of all windows of some runs."""
        sizes = self.sizes[which]
        first = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.starts[which] - first, sizes)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _slide(best, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` over each run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[:len(values) - width + reach], values[width - reach:])


def _chunks(rows: pa.Table, text: str, length: int) -> Iterator[Chunk]:
    texts, size = [], 0
    for batch in rows.to_batches(max_chunksize=64):
        for value in batch.column(text).to_pylist():
            value = b"" if value is None else value if isinstance(value, bytes) else value.encode()
            if texts and size + len(value) > CHUNK:
                yield Chunk(texts, length)
                texts, size = [], 0
            texts.append(value)
            size += len(value)
    if texts:
        yield Chunk(texts, length)


#: What blocks ask about: whether a digit has different runs; whether a run, or a window, occurs again.
DIGITS, RUNS, WINDOWS = range(3)
QUESTION = "bucket int, block long, kind int, keys binary, strings binary, flags binary"
ANSWER = "bucket int, block long, kind int, size int, found binary, first binary"


def _bits(data: pa.Scalar, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data.as_buffer(), np.uint8), count=size).astype(bool)


def _ask(block: int, kind: int, keys: np.ndarray, buckets: int, strings: np.ndarray | None = None,
         flags: np.ndarray | None = None) -> pa.RecordBatch:
    """A row for each bucket, a range of hashes, with the block's distinct keys in it.

    A flag says that the block alone answers the question with yes. Of a digit's runs one is sent.
    """
    keys, first, of = np.unique(keys, return_index=True, return_inverse=True)
    if strings is None:
        yes = np.bincount(of, minlength=len(keys)) > 1
    else:
        yes = np.bincount(of, (strings != strings[first][of]) | flags, len(keys)) > 0
        strings = strings[first]
    cuts = np.searchsorted(keys, np.array([(n << 64) // buckets for n in range(buckets)], np.uint64)).tolist() + [len(keys)]
    parts = [(n, a, b) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array([n for n, _, _ in parts], pa.int32()), pa.array([block] * len(parts), pa.int64()),
         pa.array([kind] * len(parts), pa.int32()), pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
         pa.array([b"" if strings is None else strings[a:b].tobytes() for _, a, b in parts], pa.binary()),
         pa.array([np.packbits(yes[a:b]).tobytes() for _, a, b in parts], pa.binary())],
        names=["bucket", "block", "kind", "keys", "strings", "flags"])


def _answer(group: pa.Table) -> pa.Table:
    """Bits for the keys of a bucket: the answer, and whether this row is the first to ask.

    Who is first goes by block, so that a second run gives the same answers.
    """
    group, out = group.sort_by("block"), []
    for kind in np.unique(group.column("kind").to_numpy()).tolist():
        rows = group.filter(pa.array(group.column("kind").to_numpy() == kind))
        asked = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("keys")]
        ends = np.cumsum([0, *map(len, asked)])
        keys = np.concatenate(asked)
        yes = np.concatenate([_bits(x, len(k)) for x, k in zip(rows.column("flags"), asked)])
        order = np.argsort(keys, kind="stable")
        keys, yes = keys[order], yes[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        if kind == DIGITS:
            strings = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("strings")])[order]
            yes[1:] |= ~new[1:] & (strings[1:] != strings[:-1])
        else:
            yes[1:] |= ~new[1:]
        starts = np.flatnonzero(new)
        yes = np.repeat(np.logical_or.reduceat(yes, starts), np.diff(np.append(starts, len(keys))))
        found, first = np.empty_like(yes), np.empty_like(new)
        found[order], first[order] = yes, new
        pack = lambda x: pa.array([np.packbits(x[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
        out.append(pa.table({"bucket": rows.column("bucket"), "block": rows.column("block"), "kind": rows.column("kind"),
                             "size": pa.array(map(len, asked), pa.int32()), "found": pack(found), "first": pack(first)}))
    return pa.concat_tables(out)


def _answers(kind: int, keys: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each of a block's keys in turn: the answer, and whether it is the first such key anywhere."""
    answers = answers.filter(pa.array(answers.column("kind").to_numpy() == kind)).sort_by("bucket")
    keys, at, of = np.unique(keys, return_index=True, return_inverse=True)
    sizes = answers.column("size").to_pylist()
    if sum(sizes) != len(keys):
        raise RuntimeError("the source returned other rows when it was read again; write it to a table first")
    found, first = (np.concatenate([np.empty(0, bool), *map(_bits, answers.column(c), sizes)]) for c in ("found", "first"))
    leads = np.zeros(len(of), bool)
    leads[at] = first
    return found[of], leads


def _open_windows(chunks: list[Chunk], runs: list[Runs], answers: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each chunk: which runs occur again, and the places of the windows still to compare."""
    cuts = np.cumsum([len(r.starts) for r in runs])[:-1]
    whole = lambda n: np.concatenate([r[n] for r in runs])
    mixed, _ = _answers(DIGITS, whole(2), answers)
    again, first = _answers(RUNS, whole(3), answers)
    ask = mixed & (~again | first)
    return np.split(again, cuts), [r.windows(x) for r, x in zip(runs, np.split(ask, cuts))]


def remove_repeats(df: DataFrame, text: str = "text", length: int = 200, kept: str = "kept", removed: str = "removed",
                   block_bytes: int = BLOCK_BYTES // 2) -> DataFrame:
    """``df`` with the bytes that remain of each text and the spans (start, end in bytes) taken out.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in the same
    text or another; all copies go, and overlaps count. Strings are judged on the input and never cross
    texts. A null is an empty text; texts shorter than ``length`` stay whole. Rows are kept as they are,
    repeated ones included, which repeat each other. Columns of the new names are replaced.
    """
    df = df.drop(kept, removed)
    small_batches(df)
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask_runs(batches):
        for block, rows in blocks(batches, text, block_bytes):
            runs = [c.runs() for c in _chunks(rows, text, length)]
            digits, strings, several = (np.concatenate([r[n] for r in runs]) for n in (2, 3, 4))
            yield _ask(block, DIGITS, digits, buckets, strings, several)
            yield _ask(block, RUNS, strings, buckets)

    def pack(batches):
        for block, rows in blocks(batches, text, block_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([freeze(rows)], pa.binary())],
                                             names=["block", "rows"])

    def ask_windows(packed: pa.Table, answers: pa.Table) -> pa.Table:
        chunks = list(_chunks(thaw(packed.column("rows")[0]), text, length))
        _, places = _open_windows(chunks, [c.runs() for c in chunks], answers)
        keys = np.concatenate([c.hashes(length, at) for c, at in zip(chunks, places)])
        return pa.Table.from_batches([_ask(packed.column("block")[0].as_py(), WINDOWS, keys, buckets)])

    new = with_columns(df, f"`{kept}` binary, `{removed}` array<struct<start:long,end:long>>")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(packed: pa.Table, answers: pa.Table) -> pa.Table:
        rows = thaw(packed.column("rows")[0])
        chunks = list(_chunks(rows, text, length))
        runs = [c.runs() for c in chunks]
        again, places = _open_windows(chunks, runs, answers)
        keys = [c.hashes(length, at) for c, at in zip(chunks, places)]
        found = np.split(_answers(WINDOWS, np.concatenate(keys), answers)[0], np.cumsum([len(k) for k in keys])[:-1])
        rest, spans = [], []
        for chunk, run, settled, at, same in zip(chunks, runs, again, places, found):
            at = np.concatenate([at[same], run.windows(settled)])
            change = np.zeros(len(chunk.data) + 1, np.int32)
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            for a, b in zip(chunk.bounds.tolist(), chunk.bounds[1:].tolist()):
                rest.append(chunk.data[a:b][~gone[a:b]].tobytes())
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]))).tolist()
                spans.append([{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])])
        return rows.append_column(kept, pa.array(rest, pa.binary())).append_column(removed, pa.array(spans, pa.list_(span)))

    packed = df.mapInArrow(pack, "block long, rows binary")
    first = df.select(text).mapInArrow(ask_runs, QUESTION).groupBy("bucket").applyInArrow(_answer, ANSWER)
    second = (packed.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(ask_windows, QUESTION)
              .groupBy("bucket").applyInArrow(_answer, ANSWER))
    return packed.groupBy("block").cogroup(first.union(second).groupBy("block")).applyInArrow(cut, new)
