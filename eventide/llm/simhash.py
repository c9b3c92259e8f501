"""Near-duplicate groups of texts by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.rows import saved, small_batches


def fingerprint(text: str | None, words: int) -> int:
    """Bits set in over half of the XXH64 hashes (seed 42) of a text's word shingles.

    Words are what stands between ASCII white space, in lower case for A-Z. A text of fewer words is
    one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(x) + 1 for x in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(tokens)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist())], "<u8")
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def tree_groups(points: np.ndarray, radius: int) -> np.ndarray:
    """For distinct 64-bit points, the number of the first point linked to each through near pairs.

    A BK-tree: a node's children hang on edges named by their distance to it. All points search the
    tree at once, each following only edges whose name is within the radius of its own distance.
    """
    group = np.arange(len(points))
    todo = [(group.copy(), group.copy())]
    while todo:
        tree, asking = todo.pop()
        node, rest = tree[0], tree[1:]
        far = np.bitwise_count(points[asking] ^ points[node]).astype(np.int64)
        met = np.unique(group[asking[far <= radius]])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
        if len(rest):
            edges = np.bitwise_count(points[rest] ^ points[node]).astype(np.int64)
            for edge in np.unique(edges):
                near = asking[np.abs(far - edge) <= radius]
                if len(near):
                    todo.append((rest[edges == edge], near))
    return group


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``radius`` bits; ``prints`` has distinct ones.

    The 64 bits are cut into radius + 2 pieces. Two fingerprints within the radius agree on at least
    two pieces, so they meet in the shard of that pair of pieces and its value. Each shard builds and
    searches a tree of its own, and returns a link per member rather than every pair.
    """
    cuts = np.linspace(0, 64, radius + 3).astype(int).tolist()
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    pairs = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("f").bitwiseAND(F.lit(m)).alias("bits"))
                                 for i, m in enumerate(signed)]))
    keyed = (prints.select("f", shards.alias("s")).select("f", F.col("s.pair").alias("pair"), F.col("s.bits").alias("bits"))
             .repartition("pair", "bits").sortWithinPartitions("pair", "bits"))

    def links(batches):
        def within(rows):
            pair, bits, f = rows
            cut = np.flatnonzero((np.diff(pair) != 0) | (np.diff(bits) != 0)) + 1
            start, stop = np.concatenate([[0], cut]), np.concatenate([cut, [len(f)]])
            many = stop - start > 1
            for a, b in zip(start[many].tolist(), stop[many].tolist()):
                points = f[a:b]
                group = tree_groups(points.view(np.uint64), radius)
                tied = group != np.arange(len(points))
                if tied.any():
                    yield points[tied], points[group[tied]]

        def sent(rows):
            if found := list(within(rows)):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])

        kept = None
        for batch in batches:
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("pair", "bits", "f")]
            rows = rows if kept is None else [np.concatenate(x) for x in zip(kept, rows)]
            if not len(rows[0]):
                continue
            open_ = int(np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))[-1:].sum() + 1)
            open_ = open_ if (rows[0][0], rows[1][0]) != (rows[0][-1], rows[1][-1]) else 0
            yield from sent([x[:open_] for x in rows]) if open_ else ()
            kept = [x[open_:] for x in rows]
        if kept is not None:
            yield from sent(kept)

    return keyed.mapInArrow(links, "a long, b long")


def near_duplicate_groups(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) per row of ``df``; fingerprints are signed 64-bit integers.

    ``component_id`` is the smallest id that is reachable over fingerprints at most ``max_bits`` bits
    apart. Null and empty texts have fingerprint 0 and link like any other. Repeated rows give repeated
    rows; a null id is never a component's id unless the component has no other.
    """
    def scan(batches):
        for batch in batches:
            prints = np.array([fingerprint(x, words) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "f"])

    small_batches(df)
    kind = df.schema[id].dataType.simpleString()
    prints = saved(df.select(F.col(id).alias("id"), F.col(text).alias("text"))
                    .mapInArrow(scan, f"id {kind}, f long"), "fingerprints")
    distinct = prints.groupBy("f").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(distinct.select("f"), max_bits))
    rooted = (distinct.join(roots, distinct.f == roots.node, "left")
              .select("f", "first", F.coalesce("root", "f").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("f", "component_id")
    return prints.join(named, "f").select(F.col("id").alias(id), F.col("f").alias("fingerprint"), "component_id")
