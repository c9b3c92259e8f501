"""Byte-level byte-pair encoding of whole texts, and its inverse."""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.llm.rows import with_columns
from eventide.llm.wordblocks import annotate_by_word

#: Split pattern of the byte-level vocabularies; pieces are encoded separately.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The token-byte table of a rank file: one base64 token and its id on each line."""
    lines = spark.read.text(path).where("value <> ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r[0].split() for r in lines)}


#: A space that may belong to a longer piece of white space, so that no cut stands before it.
INSIDE_SPACE = re.compile(r"\s (?!\S)")
CUTS = re.compile(r"(?<!\s)(?= )|(?= \S)")


def words_of(text: str) -> list[str]:
    """A text cut before spaces, where the split pattern always cuts too.

    Words stand without the space before them; what has none, or has others inside, gets a space in
    front instead. Such words are several times fewer, and quicker to find, than the pieces in them.
    """
    if not INSIDE_SPACE.search(text):
        words = text.split(" ")
        words[0] = " " + words[0]
        return words
    return [x[1:] if x[0] == " " and " " not in x[1:] else " " + x for x in CUTS.split(text) if x]


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text in the column ``ids`` (an array of int).

    Every distinct word of the corpus is cut by the split pattern and encoded once; a text's ids are
    those of its words in their order. Special
    tokens are ordinary text. A null or empty text has no ids. Rows are kept as they are, repeated
    ones and null keys included; a column that is already called ``ids`` is replaced.
    """
    import tiktoken

    df = df.drop(ids)
    kind = pa.list_(pa.uint16() if max(ranks.values(), default=0) < 1 << 16 else pa.int32())
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, about a megabyte

    def resolve(asked):
        encoder = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=shared.value, special_tokens={})

        class Known(dict):
            def __missing__(self, word):
                found = self[word] = encoder.encode_ordinary(word[1:] if word[:1] == " " else " " + word)
                return found

        known = Known()
        return [pa.table({"ids": pa.array(map(known.__getitem__, table.column("word").to_pylist()), kind)})
                for table in asked]

    def annotate(rows, found, codes, ends):
        values = pa.concat_arrays(found.column("ids").chunks) if found.num_rows else pa.array([], kind)
        pieces = values.take(pa.array(codes))
        return rows.append_column(ids, pa.ListArray.from_arrays(pieces.offsets.take(pa.array(ends)), pieces.values.cast(pa.int32())))

    schema = with_columns(df, f"`{ids}` array<int>")
    return annotate_by_word(df, text, words_of, resolve, annotate, schema)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; null for null."""
    by_id = {rank: token for token, rank in ranks.items()}
    table = pa.array([by_id.get(n, b"") for n in range(max(by_id) + 1)], pa.binary())

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        parts = []
        for some in (column.slice(n, 256) for n in range(0, len(column), 256)):
            tokens = table.take(some.flatten())  # their bytes lie one after another
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False))])
            offsets = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset:][ends] if len(tokens) else np.zeros_like(ends)
            parts.append(pa.Array.from_buffers(pa.binary(), len(some), [
                pc.is_valid(some).buffers()[1], pa.py_buffer(offsets.astype(np.int32)), tokens.buffers()[2]]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return joined(ids)


@F.arrow_udf(StringType())
def ids_sha256(column: pa.Array) -> pa.Array:
    """Lowercase hex digest of ids written as little-endian unsigned 32-bit integers."""
    import hashlib
    return pa.array([None if not x.is_valid else hashlib.sha256(x.values.to_numpy(zero_copy_only=False).astype("<u4")).hexdigest()
                     for x in column], pa.string())
