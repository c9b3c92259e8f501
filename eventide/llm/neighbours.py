"""Approximate nearest neighbours by cosine: p-stable hashing that also probes nearby buckets."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.rows import saved


#: Vectors for which each bucket gets one more part, so that a part fits a task's memory.
PART_ROWS = 5_000_000


def projections(size: int, tables: int, hashes: int, width: float, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Gaussian directions, which are 2-stable, and offsets of every table's hashes."""
    rng = np.random.default_rng(seed)
    return rng.standard_normal((size, tables * hashes)), rng.uniform(0, width, tables * hashes)


def probe_order(hashes: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of perturbations from the likeliest to succeed on.

    Perturbation j of 2 * hashes is the one to the j-th nearest bucket edge. A set costs the expected
    squares of its distances; sets come in order of cost by shifting or extending the last member.
    """
    m = hashes
    cost = [j * (j + 1) / (4 * (m + 1) * (m + 2)) if j <= m else
            1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2))
            for j in range(1, 2 * m + 1)]
    heap, out = [(cost[0], (0,))], [()]
    while heap and len(out) < probes:
        total, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if len({min(j, 2 * m - 1 - j) for j in chosen}) == len(chosen):  # not both edges of one hash
            out.append(chosen)
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*chosen, last + 1)))
    return out


def bucket_keys(codes: np.ndarray) -> np.ndarray:
    """One 64-bit key for the last axis of integer codes."""
    key = np.full(codes.shape[:-1], 0x9E3779B97F4A7C15, np.uint64)
    for column in np.moveaxis(codes.astype(np.int64).view(np.uint64), -1, 0):
        key = (key ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def nearest(df: DataFrame, queries: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 5,
            tables: int = 6, hashes: int = 4, width: float = 1.5, probes: int = 20) -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` rows of largest cosine that hashing finds.

    Vectors are scaled to length one and hashed into every table. A query looks into its own bucket
    and into ``probes`` - 1 others a table, in the order in which they are likeliest to hold a near
    vector. Candidates of all tables are scored exactly, in double precision on the original values;
    ties go to the smaller id. Equal vectors are hashed and scored once. Vectors that are null, empty,
    zero, of another length than most, or that hold a null or a value that is not finite take no
    part; nor does a null id. A query is never its own neighbour. Repeated ids count once.

    The defaults suit vectors whose nearest others are far off (cosines of 0.3 to 0.5); closer ones
    need fewer probes and more hashes. A bucket is searched in parts of bounded size.
    """
    spark = df.sparkSession

    def clean(rows: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        fit = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(values, lambda x: x != 0)
        return rows.select(F.col(id).alias("id"), values.alias("v")).where(F.col("id").isNotNull() & fit)

    rows, asked = clean(df), clean(queries)
    most = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if most is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{id}` long, score double")
    size = most["size"]
    # of equal vectors, no query needs more than the k smallest ids beside its own
    few = Window.partitionBy("v").orderBy("id")
    members = saved(rows.where(F.size("v") == size).distinct().withColumn("n", F.row_number().over(few))
                    .where(F.col("n") <= k + 1).withColumn("class", F.min("id").over(Window.partitionBy("v"))), "vectors")
    distinct = members.where("n = 1").select("class", "v")
    directions, offsets = projections(size, tables, hashes, width)
    sets = probe_order(hashes, probes)
    table = np.arange(tables, dtype=np.int64)

    def places(column):
        v = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        x = v / np.abs(v).max(axis=1, keepdims=True)
        x = (x / np.linalg.norm(x, axis=1, keepdims=True) @ directions + offsets) / width
        return x.reshape(-1, tables, hashes)

    parts = members.count() // PART_ROWS + 1

    def index(batches):
        for batch in batches:
            keys = bucket_keys(np.floor(places(batch.column("v"))))
            row = np.repeat(np.arange(len(keys)), tables)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(table, len(keys))), pa.array(keys.ravel()),
                 batch.column("class").take(row), batch.column("v").take(row)], names=["t", "bucket", "class", "v"])

    def probe(batches):
        for batch in batches:
            x = places(batch.column("v"))
            home = np.floor(x)
            far = np.concatenate([x - home, 1 - (x - home)], axis=2)
            near = np.argsort(far, axis=2, kind="stable")
            keys = []
            for chosen in sets:
                codes = home.copy()
                for j in chosen:
                    edge = near[:, :, j]
                    np.put_along_axis(codes, (edge % hashes)[..., None], np.take_along_axis(
                        home, (edge % hashes)[..., None], 2) + np.where(edge < hashes, -1, 1)[..., None], 2)
                keys.append(bucket_keys(codes))
            keys = np.stack(keys, axis=2)
            row = np.repeat(np.arange(len(x)), tables * len(sets))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.repeat(table, len(sets)), len(x))), pa.array(keys.ravel()),
                 batch.column("asked").take(row), batch.column("v").take(row)], names=["t", "bucket", "asked", "v"])

    wanted = asked.where(F.size("v") == size).distinct().withColumnRenamed("id", "query_id")
    seeking = saved(wanted.withColumn("asked", F.min("query_id").over(Window.partitionBy("v"))), "queries")
    once = seeking.where("asked = query_id").select("asked", "v")

    def score(seeking: pa.Table, found: pa.Table) -> pa.Table:
        matrix = lambda x: x.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        names, out = found.column("class").to_numpy(), []
        if seeking.num_rows and found.num_rows:
            v = matrix(found)
            lengths = np.sqrt((v * v).sum(axis=1))
            for q, asked in zip(matrix(seeking), seeking.column("asked").to_pylist()):
                cosines = (v @ q) / (lengths * np.sqrt(q @ q))
                top = np.lexsort((names, -cosines))[:k + 1] if len(v) > k + 1 else np.arange(len(v))
                out.append((np.full(len(top), asked), names[top], cosines[top]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("asked", "class", "score"), columns)))

    keys = ["t", "bucket", "part"]
    probed = (once.mapInArrow(probe, "t long, bucket long, asked long, v array<double>")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    indexed = (distinct.mapInArrow(index, "t long, bucket long, class long, v array<double>")
               .withColumn("part", F.pmod(F.xxhash64("class"), F.lit(parts)).cast("int")))
    scored = (probed.groupBy(*keys).cogroup(indexed.groupBy(*keys))
              .applyInArrow(score, "asked long, class long, score double").groupBy("asked", "class").agg(F.max("score").alias("score")))
    # k + 1 classes hold k neighbours even if one is the query's own and has no other member
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "class")
    kept = scored.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1).drop("r")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (kept.join(members.select("class", "id"), "class").join(seeking.select("query_id", "asked"), "asked")
            .where("id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id), "score"))
