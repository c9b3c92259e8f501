"""Stretches of a text that say the same few words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.rows import small_batches, with_columns
from eventide.llm.wordblocks import Codes, blocks, numbered

#: Least periods in a run, and least words.
TIMES, WORDS = 4, 6
#: Text compressed at once, in bytes.
BLOCK_BYTES = 4 << 20
PRIME = (1 << 31) - 1


def phrases(codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Compresses texts by naming pairs of neighbours, and yields the places of every name.

    Text ``n`` has the words from ``ends[n]`` to ``ends[n + 1]``. Repeated pairs get a name, the most
    frequent first, and names pair up again until no pair repeats. Where pairs overlap, the more
    frequent one is named, so that one round can name many. What is left of each text is then paired
    in order up to a single name. Yields for each round: the number of each place's name, and where
    its first part starts, its second part starts, and it ends.
    """
    symbol, start = codes.astype(np.int64), np.arange(len(codes))
    size, last = np.ones(len(codes), np.int64), np.zeros(len(codes), bool)
    last[ends[1:][np.diff(ends) > 0] - 1] = True
    fresh, live = int(symbol.max(initial=0)) + 1, np.ones(len(codes), bool)
    while len(symbol):
        at = np.flatnonzero(live & ~last)
        pair = symbol[at] << 32 | symbol[at + 1]
        _, kind, count = np.unique(pair, return_inverse=True, return_counts=True)
        again = count[kind] > 1
        at, kind = at[again], kind[again]
        if not len(at):
            break
        # in a row of one word, every other pair is free
        same = np.diff(at, prepend=-2) == 1
        same[1:] &= kind[1:] == kind[:-1]
        place = np.arange(len(at))
        free = (place - np.maximum.accumulate(np.where(same, 0, place))) % 2 == 0
        weight = np.zeros(len(symbol) + 2, np.int64)
        weight[at[free] + 1] = count[kind[free]] << 32 | kind[free] + 1
        own = weight[at + 1]
        named = free & (own > weight[at]) & (own > weight[at + 2])
        live[:] = False
        live[at] = True
        at, (_, kind) = at[named], np.unique(kind[named], return_inverse=True)
        yield kind, start[at], start[at + 1], start[at + 1] + size[at + 1]
        live[at] = live[at - 1] = True
        symbol[at], fresh = fresh + kind, fresh + int(kind.max()) + 1
        symbol, start, size, last, live = _joined(at, symbol, start, size, last, live)
    while not last.all():
        first = np.concatenate([[True], last[:-1]])
        place = np.arange(len(last))
        at = np.flatnonzero(((place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0) & ~last)
        yield np.arange(len(at)), start[at], start[at + 1], start[at + 1] + size[at + 1]
        symbol, start, size, last, live = _joined(at, symbol, start, size, last, live)


def _joined(at, symbol, start, size, last, live):
    """The sequence after each place of ``at`` has taken in the one behind it."""
    size[at] += size[at + 1]
    last[at] = last[at + 1]
    keep = np.ones(len(symbol), bool)
    keep[at + 1] = False
    return symbol[keep], start[keep], size[keep], last[keep], live[keep]


class Sameness:
    """Tells whether stretches of words are equal, by two hashes of every prefix."""

    def __init__(self, codes: np.ndarray):
        self.sides = []
        for base in (1_000_003, 754_974_721):
            power = np.ones(1, np.int64)
            while len(power) <= len(codes):
                power = np.concatenate([power, power * (int(power[-1]) * base % PRIME) % PRIME])
            values = (codes + 1) * np.int64(base) % PRIME * power[:len(codes)] % PRIME
            self.sides.append((np.concatenate([[0], np.cumsum(values)]) % PRIME, power))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` equal those from ``b``, which lies behind it."""
        good = np.ones(len(a), bool)
        for total, power in self.sides:
            good &= (total[a + length] - total[a]) % PRIME * power[b - a] % PRIME == (total[b + length] - total[b]) % PRIME
        return good

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many words, up to ``most``, are equal from ``a`` and ``b`` on, or before them if ``way`` is -1."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = middle if way < 0 else 0
            good = self.equal(a - back, b - back, middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def _squares(codes: np.ndarray, middle: np.ndarray, room: np.ndarray, way: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of the middle, q) where a stretch of q words next to a middle seems to repeat on that side."""
    most = room // 2
    of = np.repeat(np.arange(len(middle)), most)
    q = np.arange(len(of)) - np.repeat(np.cumsum(most) - most, most) + 1
    near = middle[of] if way > 0 else middle[of] - 1
    good = np.flatnonzero(codes[near] == codes[near + way * q])
    of, q, near = of[good], q[good], near[good] + way * (q[good] - 1)
    good = codes[near] == codes[near + way * q]
    return of[good], q[good]


def _crossing(codes, same, start, middle, end):
    """(number of the name, start, end, period) of the runs inside names that touch their middle."""
    found = []
    for way, room in ((1, end - middle), (-1, middle - start)):
        of, q = _squares(codes, middle, room, way)
        # a run of four periods has two of them on one side of the middle
        a = middle[of] if way > 0 else middle[of] - 2 * q
        good = same.equal(a, a + q, q)
        of, q = of[good], q[good]
        a = middle[of] if way > 0 else middle[of] - q
        lo = a - same.reach(a, a + q, a - start[of], -1)
        hi = a + q + same.reach(a, a + q, end[of] - a - q, 1)
        good = hi - lo >= np.maximum(WORDS, TIMES * q)
        found.append((of[good], lo[good], hi[good], q[good]))
    of, lo, hi, q = map(np.concatenate, zip(*found))
    order = np.lexsort((q, hi, lo, of))
    of, lo, hi, q = of[order], lo[order], hi[order], q[order]
    # the same stretch has multiples of its smallest period too
    new = np.ones(len(of), bool)
    new[1:] = (np.diff(of) != 0) | (np.diff(lo) != 0) | (np.diff(hi) != 0)
    return of[new], lo[new], hi[new], q[new]


def find_runs(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in the texts, by start and period."""
    same, found = Sameness(codes), [(np.empty(0, np.int64),) * 3]
    for kind, start, middle, end in phrases(codes, ends):
        # a name says the same everywhere: search it once, and carry what is found to all its places
        _, first = np.unique(kind, return_index=True)
        large = first[end[first] - start[first] >= WORDS]
        of, lo, hi, q = _crossing(codes, same, start[large], middle[large], end[large])
        if not len(of):
            continue
        name, base = kind[large][of], start[large][of]
        order = np.argsort(kind, kind="stable")
        bounds = np.searchsorted(kind[order], [name, name + 1])
        times = bounds[1] - bounds[0]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        moved = start[order[np.repeat(bounds[0], times) + nth]] - np.repeat(base, times)
        found.append((np.repeat(lo, times) + moved, np.repeat(hi, times) + moved, np.repeat(q, times)))
    lo, hi, q = map(np.concatenate, zip(*found))
    # names inside a run hold parts of it
    order = np.lexsort((-hi, lo, q))
    lo, hi, q = lo[order], hi[order], q[order]
    reached = np.maximum.accumulate(hi + q * (len(codes) + 1))
    whole = np.ones(len(lo), bool)
    whole[1:] = reached[1:] > reached[:-1]
    lo, hi, q = lo[whole], hi[whole], q[whole]
    order = np.lexsort((q, lo))
    return lo[order], hi[order], q[order]


def collapse_runs(df: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``df`` with the periodic runs of each whole text, and the text with one period left of each.

    Words stand between ASCII white space. A run is a longest stretch of words in which words
    ``period`` apart are equal, for its smallest period; it has at least ``TIMES`` periods and ``WORDS``
    words. ``runs`` lists (start, length, period) in words, by start, then period. ``collapsed`` joins by
    one space the words that are in the first period of every run that holds them. A null or empty text has no
    runs and an empty rest. Rows are kept, repeated ones and null keys included; columns of the new names are replaced.
    """
    df = df.drop(runs, collapsed)
    small_batches(df)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches):
        for _, rows in blocks(batches, text, BLOCK_BYTES):
            words = [x.encode().split() if x else [] for x in rows.column(text).to_pylist()]
            codes, ends = numbered(words, Codes())
            lo, hi, q = find_runs(codes.astype(np.int64), ends)
            gone = np.cumsum(np.bincount(lo + q, minlength=len(codes) + 1) - np.bincount(hi, minlength=len(codes) + 1)) > 0
            bounds = np.searchsorted(lo, ends)
            rest = [b" ".join(own if a == b else [w for w, out in zip(own, gone[start:].tolist()) if not out])
                    for own, start, a, b in zip(words, ends.tolist(), bounds.tolist(), bounds[1:].tolist())]
            values = pa.StructArray.from_arrays([lo - np.repeat(ends[:-1], np.diff(bounds)), hi - lo, q], fields=list(run))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)
            table = rows.append_column(runs, lists).append_column(collapsed, pa.array(rest, pa.binary()).cast(pa.string()))
            yield from table.combine_chunks().to_batches()

    return df.mapInArrow(scan, with_columns(df, f"`{runs}` array<struct<start:long,length:long,period:long>>, `{collapsed}` string"))
