"""How the tokens of two tokenizers cover each other, and which pairs of tokens belong together corpus-wide."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventide.llm.bpe import PIECES
from eventide.llm.rows import saved, small_batches
from eventide.llm.wordblocks import BLOCK_BYTES, Codes, blocks, freeze, numbered, thaw

#: Parts into which records are dealt by the second tokenizer's ids.
PARTS = 16
#: Pairs that a task counts at once, and neighbouring tasks whose records meet in one group.
HELD, TASKS = 2_000_000, 16
FACTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
FOUND = "n_best long, count_sum long"


@dataclass
class Tokenizers:
    """A byte-level vocabulary as ranks, and the bytes of a sentence-piece model."""

    ranks: dict[bytes, int]
    model: bytes


def read_tokenizers(spark: SparkSession, byte_level: str, pieces: str) -> Tokenizers:
    """The tokenizers of a byte-level ``.json`` file and a sentence-piece ``.model`` file."""
    model = json.loads(spark.read.text(byte_level, wholetext=True).first()[0])["model"]
    # printable characters stand for their own byte, those from 256 on for the others in order
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(shown)))}
    ranks = {bytes(map(byte_of.__getitem__, token)): n for token, n in model["vocab"].items() if set(token) <= set(byte_of)}
    special = len(model["merges"]) + 256  # ids behind the merges belong to special tokens
    return Tokenizers({token: n for token, n in ranks.items() if n < special},
                      bytes(spark.read.format("binaryFile").load(pieces).first()["content"]))


#: Where both tokenizers always begin a token: at a space behind anything but white space.
CUTS = re.compile(r"(?<!\s)(?= )")
INSIDE_SPACE = re.compile(r"\s ")


def words_of(text: str) -> list[str]:
    """A text cut where both tokenizers cut too, each word without the one space before it."""
    if INSIDE_SPACE.search(text) or text[0] == " ":
        return [x[1:] for x in CUTS.split(" " + text) if x]
    return text.split(" ")


class Aligner:
    """Tokens of distinct words under both tokenizers, and how they overlap."""

    def __init__(self, tokenizers: Tokenizers):
        import sentencepiece
        import tiktoken
        self.a = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=tokenizers.ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.model)
        tokens = {n: token for token, n in tokenizers.ranks.items()}
        self.a_bytes = pa.array([tokens.get(n, b"") for n in range(max(tokens) + 1)], pa.binary())
        self.b_bytes = pa.array([self._piece(n) for n in range(self.b.get_piece_size())], pa.binary())
        self.space = self.b.piece_to_id("▁")

    def _piece(self, n: int) -> bytes:
        piece = self.b.id_to_piece(n)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(n) else piece.replace("▁", " ").encode()

    def align(self, words: list[str]) -> pa.Table:
        """For each word with a space before it: good, n_a, n_b, n_groups, its groups as text, and its links.

        A word is good if the tokens of both sides spell it. Others have no tokens.
        """
        a = [self.a.encode_ordinary(" " + w) for w in words]
        b = [ids or [self.space] for ids in self.b.encode(words, num_threads=1)]  # no piece stands for no text
        spelt = pa.array([b" " + w.encode() for w in words], pa.binary())
        good = np.ones(len(words), bool)
        for ids, table in ((a, self.a_bytes), (b, self.b_bytes)):
            ids = pa.array(ids, pa.list_(pa.int32()))
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, table.take(ids.flatten())), b"")
            good &= pc.equal(joined, spelt).to_numpy(zero_copy_only=False)
        a, b = (pa.array([x if fine else [] for x, fine in zip(ids, good.tolist())], pa.list_(pa.int32())) for ids in (a, b))
        return self._overlaps(a, b, good)

    def _overlaps(self, a: pa.ListArray, b: pa.ListArray, good: np.ndarray) -> pa.Table:
        ids_a, ids_b = a.flatten(), b.flatten()
        n_a, n_b = (pc.list_value_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (a, b))
        ends_a, ends_b = (np.cumsum(pc.binary_length(table.take(ids)).to_numpy(zero_copy_only=False).astype(np.int64))
                          for table, ids in ((self.a_bytes, ids_a), (self.b_bytes, ids_b)))
        # tokens of both sides lie on one line of bytes; between two ends, one token of each overlaps
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        word_ends = ends_a[np.cumsum(n_a)[n_a > 0] - 1]
        both = np.isin(ends_a, ends_b, assume_unique=True)
        count = lambda where: np.bincount(np.searchsorted(word_ends, where), minlength=len(word_ends))
        spread = lambda values: np.bincount(np.flatnonzero(n_a > 0), values, len(n_a)).astype(np.int64)
        links, groups = spread(count(ends)), spread(count(ends_a[both]))
        listed = []
        for ids, stops in ((ids_a, ends_a), (ids_b, ends_b)):
            cut = np.concatenate([[0], np.flatnonzero(np.isin(stops, ends_a[both], assume_unique=True)) + 1]).astype(np.int32)
            listed.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(cut), ids.cast(pa.string())), ","))
        offsets = lambda sizes: pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        pair = pc.binary_join_element_wise(*listed, "|")
        codes = ids_b.to_numpy().astype(np.int64)[at_b] << 32 | ids_a.to_numpy().astype(np.int64)[at_a]
        return pa.table({"good": pa.array(good), "n_a": n_a, "n_b": n_b, "n_groups": groups,
                         "groups": pc.binary_join(pa.ListArray.from_arrays(offsets(groups), pair), ";"),
                         "links": pa.ListArray.from_arrays(offsets(links), pa.array(codes))})


def _aligned(aligner: Aligner, texts: list[str]) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """The facts of each text; all links one after another, as pairs of ids, and the number of each one's text."""
    known = Codes()
    codes, ends = numbered([words_of(x) if x else [] for x in texts], known)
    words = aligner.align(list(known))
    sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[codes])])[ends])
    column = lambda name: words.column(name).to_numpy()
    good = (sums(~column("good")) == 0) & (np.diff(ends) > 0)
    groups = column("groups").tolist()
    digests = [sha256(";".join(map(groups.__getitem__, codes[a:b].tolist())).encode()).hexdigest() if fine else ""
               for a, b, fine in zip(ends, ends[1:], good.tolist())]
    links = words.column("links").combine_chunks()
    size = pc.list_value_length(links).to_numpy(zero_copy_only=False).astype(np.int64)
    facts = [*(pa.array(good * sums(x)) for x in (column("n_a"), column("n_b"), column("n_groups"), size)), pa.array(digests, pa.string())]
    of = np.repeat(np.arange(len(texts)), np.diff(ends))
    codes, of = codes[good[of]], of[good[of]]
    return facts, links.take(pa.array(codes)).flatten().to_numpy(), np.repeat(of, size[codes])


def _runs(links: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Compressed runs of records (pair, text), in the order of their pairs: the part, its pairs, and their texts."""
    pairs, codes = np.unique(links, return_inverse=True)
    part = (pairs >> 32) % PARTS
    order = np.argsort(part, kind="stable")
    place = np.empty(len(pairs), np.int64)
    place[order] = np.arange(len(pairs))
    pairs, bounds = pairs[order], np.searchsorted(part[order], np.arange(PARTS + 1))
    records = np.sort(place[codes] << 32 | texts)
    first = np.flatnonzero(np.diff(records, prepend=-1))
    times = np.diff(first, append=len(records))
    records = records[first]
    starts = np.searchsorted(records >> 32, np.arange(len(pairs) + 1))
    total = np.bincount(codes, minlength=len(pairs))[order]
    for n in range(PARTS):
        lo, hi = int(bounds[n]), int(bounds[n + 1])
        if lo < hi:
            of = slice(int(starts[lo]), int(starts[hi]))
            head = pa.table({"pair": pairs[lo:hi], "n": total[lo:hi], "texts": np.diff(starts[lo:hi + 1]).astype(np.int32)})
            text = (records[of] & 0xFFFFFFFF).astype(np.int32)
            tail = pa.table({"step": np.diff(text, prepend=np.int32(0)), "times": times[of].astype(np.int32)})
            yield n, freeze(head), freeze(tail)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n): links of each pair in a task's runs, merged by their heads."""
    def by_token(run):
        pair, n = run.column("pair").to_numpy(), run.column("n").to_numpy()
        starts = np.flatnonzero(np.diff(pair >> 32, prepend=-1)).tolist()
        for lo, hi in zip(starts, [*starts[1:], len(pair)]):
            yield int(pair[lo] >> 32), pair[lo:hi], n[lo:hi]

    def merged(parts):
        for runs in parts.values():
            pairs, sums = [], []
            for _, same in groupby(heapq.merge(*map(by_token, runs), key=itemgetter(0)), itemgetter(0)):
                _, pair, n = zip(*same)
                pair, of = (pair[0], slice(None)) if len(pair) == 1 else np.unique(np.concatenate(pair), return_inverse=True)
                pairs.append(pair)
                sums.append(n[0] if len(n) == 1 else np.bincount(of, np.concatenate(n)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(sums))], names=["pair", "n"])

    parts, held = {}, 0
    for batch in batches:
        for part, data in zip(batch.column("part").to_pylist(), batch.column("pairs")):
            run = thaw(data)
            parts.setdefault(part, []).append(run)
            held += run.num_rows
            if held > HELD:
                yield from merged(parts)
                parts, held = {}, 0
    yield from merged(parts)


def _ranked(group: pa.Table) -> pa.Table:
    """One part's pairs in the order of their second token, each with its count and whether none is higher."""
    pair, n = group.column("pair").to_numpy(), group.column("n").to_numpy()
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    starts = np.flatnonzero(np.diff(pair >> 32, prepend=-1))
    best = np.repeat(np.maximum.reduceat(n, starts), np.diff(starts, append=len(n)))
    return pa.table({"part": group.column("part")[:1], "counts": [freeze(pa.table({"pair": pair, "n": n, "best": n == best}))]})


def _contributions(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """(block, best, sums): what one part's pairs add to each text of the blocks."""
    counts = thaw(counts.column("counts")[0])
    pair, n, best = (counts.column(k).to_numpy(zero_copy_only=False) for k in ("pair", "n", "best"))
    found = []
    for heads, tails in zip(runs.column("pairs"), runs.column("texts")):
        head, tail = thaw(heads), thaw(tails)
        at = np.repeat(np.searchsorted(pair, head.column("pair").to_numpy()), head.column("texts").to_numpy())
        step, times = tail.column("step").to_numpy(), tail.column("times").to_numpy()
        text = np.cumsum(step, dtype=np.int64)
        sums = np.zeros((2, int(text.max()) + 1), np.int64)
        np.add.at(sums[0], text, times * best[at])
        np.add.at(sums[1], text, times * n[at])
        found.append(freeze(pa.table({"best": sums[0], "sum": sums[1]})))
    return pa.table({"block": runs.column("block"), "found": pa.array(found, pa.binary())})


def align_tokens(df: DataFrame, tokenizers: Tokenizers, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of both tokenizers lie over each whole text, and how usual their pairs are.

    Side a encodes a space and the text by the byte-level vocabulary, side b the same by the
    sentence-piece model. Returns the columns of ``df`` but the text, and: ``n_a``, ``n_b``, tokens;
    ``n_groups``, stretches between places where tokens of both sides end; ``n_links``, pairs of
    overlapping tokens; ``groups_sha256``, digest of the ids as ``a1,a2|b1;a3|b2``; ``n_best``, links
    whose pair of ids no pair with the same b id exceeds in links over all texts, ties included;
    ``count_sum``, over a text's links how many links of all texts hold the same pair. Texts that are null,
    empty or not spelt by the tokens of both sides have zeros and an empty digest. Rows are kept,
    repeated ones and null keys included; columns of the new names are replaced.

    Both sides begin a token at every space behind a word, so each distinct word of a block of texts
    is aligned once. Records of pairs and texts are sorted by pair into compressed runs, which are
    written to the shared folder. Merging runs gives the counts; their number is bounded by the two
    vocabularies. The counts then go back to the runs, a few tasks' at a time.
    """
    names = [part.split()[0] for part in f"{FACTS}, {FOUND}".split(", ")]
    df = df.drop(*names)
    small_batches(df)
    shared = df.sparkSession.sparkContext.broadcast(tokenizers)  # two vocabulary files, some megabytes
    facts, found = StructType.fromDDL(FACTS).fields, StructType.fromDDL(FOUND).fields
    own = [*(f for f in df.schema if f.name != text), *facts]
    # columns are numbered inside, so that no name can clash
    inner = [StructField(f"c{n}", f.dataType) for n, f in enumerate(own)]
    schema = StructType([*inner, *StructType.fromDDL("block long, row int, part int, pairs binary, texts binary").fields])

    def tokenise(batches):
        aligner = Aligner(shared.value)
        for block, rows in blocks(batches, text, block_bytes):
            values, links, texts = _aligned(aligner, [x or "" for x in rows.column(text).to_pylist()])
            size = len(rows)
            columns = [*(rows.column(f.name) for f in own[:-len(facts)]), *map(pa.array, values),
                       pa.array([block] * size, pa.int64()), pa.array(range(size), pa.int32()),
                       pa.nulls(size, pa.int32()), *[pa.nulls(size, pa.binary())] * 2]
            result = pa.table(columns, names=schema.names).combine_chunks()
            yield from result.to_batches()
            for run in _runs(links, texts):
                cells = {"block": block} | dict(zip(("part", "pairs", "texts"), run))
                yield pa.RecordBatch.from_arrays([pa.array([cells.get(f.name)], f.type) for f in result.schema], schema=result.schema)

    records = saved(df.mapInArrow(tokenise, schema), "token-records")
    runs = records.where("part is not null").select("block", "part", "pairs", "texts", F.shiftright("block", 32).alias("task"))
    runs = runs.withColumn("tasks", F.floor(F.col("task") / TASKS))
    pairs = runs.select("part", "pairs").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = (pairs.withColumn("part", (F.shiftright("pair", 32) % PARTS).cast("int")).groupBy("part")
              .applyInArrow(_ranked, "part int, counts binary"))
    wanted = runs.select("part", "tasks").distinct().join(counts, "part").toDF("of_part", "of_tasks", "counts")
    given = (runs.groupBy("part", "tasks").cogroup(wanted.groupBy("of_part", "of_tasks"))
             .applyInArrow(_contributions, "block long, found binary"))

    def finish(rows: pa.Table, parts: pa.Table) -> pa.Table:
        sums = np.zeros((2, rows.num_rows), np.int64)
        for part in map(thaw, parts.column("found")):
            sums[:, :part.num_rows] += np.stack([part.column("best").to_numpy(), part.column("sum").to_numpy()])
        rows = rows.sort_by("row").select(range(len(own)))
        return rows.append_column("best", pa.array(sums[0])).append_column("sum", pa.array(sums[1]))

    texts = records.where("part is null").select(*[f.name for f in inner], "block", "row")
    joined = (texts.groupBy("block").cogroup(given.groupBy("block"))
              .applyInArrow(finish, StructType([*inner, *StructType.fromDDL("best long, sum long").fields])))
    return joined.toDF(*[f.name for f in [*own, *found]])
