"""Quality rules on how much of a text repeats: duplicated word sequences and lines."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.rows import small_batches, with_columns
from eventide.llm.wordblocks import Codes, numbered

#: Greatest share of a text's characters that may lie in repeats of sequences of so many words. The limits
#: leave room for a text of 50 words that says one sentence twice.
WORD_SHARES = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: Greatest share of its characters that may lie in lines that repeat an earlier line.
LINE_SHARE = 0.3
SYMBOLS = "#*$%&|<>"
COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "line_share double, word_shares array<double>")


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """64-bit values that look random, different for different numbers."""
    x = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def repeated_windows(codes: np.ndarray, ends: np.ndarray, lengths: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length the starts of the windows that occur again in their text, and which follow an equal one.

    ``codes`` numbers the words of all texts, text ``n`` from ``ends[n]`` to ``ends[n + 1]``. The hash of a
    window grows by one word at a time. A longer window can only repeat where the shorter one at its
    start does, so that few are left to compare.
    """
    of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    room = ends[1:][of] - np.arange(len(codes))
    word, at = _mixed(codes + 1), np.arange(len(codes))
    hashes, size, found = _mixed(~of), 0, {}
    for length in sorted(lengths):
        fits = room[at] >= length
        at, hashes = at[fits], hashes[fits]
        for n in range(size, length):
            hashes = hashes * np.uint64(0x100000001B3) + word[at + n]
        size = length
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        same = ranked[1:] == ranked[:-1]
        later = np.zeros(len(at), bool)
        later[order[1:][same]] = True
        again = later.copy()
        again[order[:-1][same]] = True
        at, hashes, later = at[again], hashes[again], later[again]
        found[length] = at, later
    return found


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``length`` words at one of the starts."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + length, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def _repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and their characters."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0, 0
    seen, again = set(), []
    for line in lines:
        if line in seen:
            again.append(line)
        elif line.strip(" \t\v\f\r"):
            seen.add(line)
    return len(again), sum(map(len, again))


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """The columns of ``measure_repetition`` for some texts."""
    known = Codes()
    codes, ends = numbered([x.encode().split() for x in texts], known)
    size = np.fromiter((len(w.decode()) for w in known), np.int64, len(known))[codes]
    total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
    found = repeated_windows(codes, ends, [3, *WORD_SHARES])
    lines = np.array([_repeated_lines(x) for x in texts], np.int64).reshape(-1, 2)
    chars = total(size)
    shares = [total(size * covered(at[later], n, len(codes))) / np.maximum(chars, 1)
              for n, (at, later) in found.items() if n in WORD_SHARES]
    return {"n_words": np.diff(ends), "word_chars": chars,
            "n_symbols": np.array([sum(map(x.count, SYMBOLS)) for x in texts], np.int64), "n_dup_lines": lines[:, 0],
            "n_repeat_words": total(covered(found[3][0], 3, len(codes))),
            "line_share": lines[:, 1] / np.maximum([len(x) for x in texts], 1), "word_shares": np.stack(shares, axis=1)}


def measure_repetition(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with counts of each whole text and the shares of it that repeat.

    Words stand between ASCII white space. New columns: ``n_words``; ``word_chars``, characters in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words
    in sequences of three that occur again in the text; ``line_share``, the share of characters in
    repeated lines; ``word_shares``, for each length of ``WORD_SHARES`` the share of ``word_chars`` in
    sequences that follow an equal one. A null or empty text has zeros. Rows are kept, repeated ones
    and null keys included; columns of the new names are replaced.
    """
    names = [part.split()[0] for part in COLUMNS.split(", ")]
    df = df.drop(*names)
    small_batches(df)

    def scan(batches):
        for batch in batches:
            for n in range(0, len(batch), 250):
                rows = batch.slice(n, 250)
                found = measure([x or "" for x in rows.column(text).to_pylist()])
                shares = found.pop("word_shares")
                lists = pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), len(WORD_SHARES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, found.values()), lists],
                                                 names=[*rows.schema.names, *names])

    return df.mapInArrow(scan, with_columns(df, COLUMNS))


def repeats_little(word_shares: Mapping[int, float] = WORD_SHARES, line_share: float = LINE_SHARE) -> Column:
    """True for measured texts of which no more than the given shares repeat."""
    limits = [F.col("word_shares")[n] <= word_shares[length] for n, length in enumerate(WORD_SHARES) if length in word_shares]
    verdict = F.col("line_share") <= line_share
    for limit in limits:
        verdict = verdict & limit
    return verdict
