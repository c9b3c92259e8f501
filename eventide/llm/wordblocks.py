"""Looking up every word of a corpus in a table too large to broadcast, one distinct word at a time.

A corpus repeats its words so often that joining each occurrence with a word table moves many
times the corpus. Here documents are read in blocks of some megabytes. Each block sends its
distinct words, dealt out by word; all copies of a word meet in one bucket, which resolves the word
once and answers every block that asked; the answers meet the block's rows again. Rows cross the
network once, compressed, and words once per block.

The source is read twice and must return the same rows in the same partitions both times, as
files do. Write the result of a shuffle to a table first. If other rows come back, the job fails.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.rows import small_batches
from eventide.session import scratch_path

#: Text of a block in bytes: large blocks repeat more of their words, small ones need less memory.
BLOCK_BYTES = 8 << 20


def freeze(table: pa.Table) -> bytes:
    """A table as compressed bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, table.schema, options=options) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def thaw(data: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()


def blocks(batches: Iterator[pa.RecordBatch], text: str, block_bytes: int) -> Iterator[tuple[int, pa.Table]]:
    """Numbered blocks of a task's rows; the cuts depend on the texts alone, not on the batches."""
    task = TaskContext.get().partitionId() << 32
    done, number, parts = 0, 0, []
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = done + np.cumsum(sizes, dtype=np.int64)
        of = (ends - sizes) // block_bytes
        start = 0
        for stop in [*(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]:
            if stop == start:
                continue
            if of[start] != number and parts:
                yield task + number, pa.Table.from_batches(parts)
                parts = []
            number = int(of[start])
            parts.append(batch.slice(start, stop - start))
            start = stop
        done = int(ends[-1]) if len(ends) else done
    if parts:
        yield task + number, pa.Table.from_batches(parts)


class Codes(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        code = self[key] = len(self)
        return code


def numbered(texts: list[list], codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words one after another, and where each text's begin and the last one's end."""
    ends = np.cumsum([0, *map(len, texts)])
    return np.fromiter(map(codes.__getitem__, chain.from_iterable(texts)), np.int32, ends[-1]), ends


def _buckets(words: pa.Array, buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words.cast(pa.binary()).to_pylist()), np.int64, len(words)) % buckets


def _dealt(table: pa.Table, of: np.ndarray) -> list[tuple[int, bytes]]:
    """Each bucket's rows of a table that is in the order of its buckets."""
    cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
    return [(int(of[a]), freeze(table.slice(a, b - a))) for a, b in zip(cuts, cuts[1:]) if b > a]


def _answers(asked: DataFrame, resolve: Callable[[list[pa.Table]], list[pa.Table]]) -> DataFrame:
    def answer(group: pa.Table) -> pa.Table:
        found = resolve([thaw(x) for x in group.column("asked")])
        return pa.table({"bucket": group.column("bucket"), "block": group.column("block"),
                         "found": pa.array(map(freeze, found), pa.binary())})

    return asked.groupBy("bucket").applyInArrow(answer, "bucket int, block long, found binary")


def _packed(df: DataFrame, text: str, block_bytes: int) -> DataFrame:
    def pack(batches):
        for block, rows in blocks(batches, text, block_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([freeze(rows)], pa.binary())],
                                             names=["block", "rows"])

    return df.mapInArrow(pack, "block long, rows binary")


def _found(tables: list[pa.Table], resolve) -> pa.Table:
    return pa.concat_tables(tables or resolve([pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})]))


OTHER_ROWS = "the source returned other rows when it was read again; write it to a table first"


def annotate_by_word(df: DataFrame, text: str, split: Callable[[str], list],
                     resolve: Callable[[list[pa.Table]], list[pa.Table]],
                     annotate: Callable[[pa.Table, pa.Table, np.ndarray, np.ndarray], pa.Table], schema: StructType) -> DataFrame:
    """Rows of ``df`` with what their words look up to.

    ``split`` cuts a text into words (strings or bytes). ``resolve`` gets the words of one bucket as a
    table for each block that holds some, and returns a table of as many rows for each. ``annotate``
    gets a block's rows, a row for each distinct word of it, the number of that row for each word of
    the texts in their order, and the bounds of the texts in that list; it returns rows of ``schema``.
    There are as many buckets as shuffle partitions.
    """
    small_batches(df)
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(rows):
        codes = Codes()
        parts = [numbered([split(x) if x else [] for x in batch.column(text).to_pylist()], codes)
                 for batch in rows.to_batches(max_chunksize=256)]
        ends = np.cumsum([0, *(n for _, e in parts for n in np.diff(e).tolist())])
        words = pa.array(codes, pa.binary() if codes and isinstance(next(iter(codes)), bytes) else pa.string())
        of = _buckets(words, buckets)
        # by bucket, then by word, which compresses best
        order = pc.array_sort_indices(words).to_numpy()
        order = order[np.argsort(of[order], kind="stable")]
        return words, np.concatenate([c for c, _ in parts]) if parts else np.empty(0, np.int32), ends, of, order

    def send(batches):
        for block, rows in blocks(batches, text, BLOCK_BYTES):
            words, _, _, of, order = index(rows)
            parts = _dealt(pa.table({"word": words}).take(order), of[order])
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in parts], pa.int32()), pa.array([block] * len(parts), pa.int64()),
                 pa.array([d for _, d in parts], pa.binary())], names=["bucket", "block", "asked"])

    names = [f.name for f in schema]

    def finish(packed: pa.Table, answers: pa.Table) -> pa.Table:
        rows = thaw(packed.column("rows")[0])
        words, codes, ends, _, order = index(rows)
        found = _found([thaw(x) for x in answers.sort_by("bucket").column("found")], resolve)
        if found.num_rows != len(words):
            raise RuntimeError(OTHER_ROWS)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        return annotate(rows, found.take(place), codes, ends).select(names)

    answers = _answers(df.select(text).mapInArrow(send, "bucket int, block long, asked binary"), resolve)
    return _packed(df, text, BLOCK_BYTES).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


class CodedTexts:
    """Texts cut into words once and written as numbers, for jobs that need their words several times.

    ``split`` cuts an array of texts into one array of words and the bounds of the texts in it.
    The boolean column ``counted`` says which rows' words are counted.
    """

    def __init__(self, df: DataFrame, text: str, split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]], counted: str,
                 block_bytes: int = BLOCK_BYTES):
        self.df, self.text, self.block_bytes = df, text, block_bytes
        small_batches(df)
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        def send(batches):
            for block, rows in blocks(batches, text, block_bytes):
                texts = rows.column(text).combine_chunks()
                words, ends = split(texts)
                words, codes = (x := words.dictionary_encode()).dictionary, x.indices.to_numpy()
                of = _buckets(words, buckets)
                order = np.argsort(of, kind="stable")
                place = np.empty(len(words), np.int32)
                place[order] = np.arange(len(words))
                codes, counts = place[codes], rows.column(counted).to_numpy()
                sums = np.bincount(codes[np.repeat(counts, np.diff(ends))], minlength=len(words))
                table = pa.table({"word": words.take(pa.array(order)).cast(pa.binary()), "n": sums.astype(np.int64)})
                coded = pa.table({"codes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), codes), "counted": counts,
                                  "bytes": _bytes(texts)})
                # a block's texts come with all of its words
                parts = [(-1, freeze(table.select(["word"])), freeze(coded)), *((*x, None) for x in _dealt(table, of[order]))]
                bucket, asked, coded = zip(*parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b < 0 for b in bucket]), pa.array(bucket, pa.int32()), pa.array([block] * len(parts), pa.int64()),
                     pa.array(asked, pa.binary()), pa.array(coded, pa.binary())], names=["whole", "bucket", "block", "asked", "coded"])

        path, schema = scratch_path(df.sparkSession, "coded"), "whole boolean, bucket int, block long, asked binary, coded binary"
        df.select(text, counted).mapInArrow(send, schema).write.partitionBy("whole").parquet(path)
        written = df.sparkSession.read.schema(schema).parquet(path)
        #: (block, asked, coded): a block's distinct words and its texts, as numbers of these words.
        self.texts = written.where("whole").select("block", "asked", "coded")
        self._asked = written.where("not whole").select("bucket", "block", "asked")

    def summarise_words(self, summary: Callable[[list[pa.Table]], pa.Table], schema: str) -> DataFrame:
        """What ``summary`` returns for the words of each bucket: a table for each block, with their counts in ``n``."""
        return self._asked.groupBy("bucket").applyInArrow(lambda group: summary([thaw(x) for x in group.column("asked")]), schema)

    def annotate(self, resolve: Callable[[list[pa.Table]], list[pa.Table]],
                 annotate: Callable[[pa.Table, pa.Table, np.ndarray, np.ndarray], pa.Table], schema: StructType) -> DataFrame:
        """Rows of the source with what their words look up to; arguments as for ``annotate_by_word``."""
        names, text = [f.name for f in schema], self.text

        def finish(packed: pa.Table, answers: pa.Table) -> pa.Table:
            if not packed.num_rows or not answers.num_rows:
                raise RuntimeError(OTHER_ROWS)
            rows = thaw(packed.column("rows")[0])
            coded, *found = map(thaw, answers.sort_by("bucket").column("found"))
            if not np.array_equal(coded.column("bytes").to_numpy(), _bytes(rows.column(text))):
                raise RuntimeError(OTHER_ROWS)
            return annotate(rows, _found(found, resolve), *codes_of(coded)).select(names)

        texts = self.texts.select(F.lit(-1).alias("bucket"), "block", F.col("coded").alias("found"))
        answers = _answers(self._asked, resolve).union(texts)
        return _packed(self.df, text, self.block_bytes).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def _bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), -1).to_numpy().astype(np.int64)


def codes_of(coded: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words of a block's texts, and the bounds of the texts among them."""
    lists = coded.column("codes").combine_chunks()
    return lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()])
