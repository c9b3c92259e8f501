"""Cleans the documents of a folder for training and encodes them, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all rows that the one before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, credentials, decontaminate, simhash, toxicity
from eventide.llm.rows import saved
from eventide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity, as the labels teach it; those without text stay."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model, toxicity="_toxicity", spans="_spans").where("_toxicity < 0.7").select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, written so that it never changes."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that of smallest id, and one without an id only if none has one."""
    rows = numbered(docs)
    keyed = rows.select("text", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row").alias("key"))
    groups = simhash.near_duplicate_groups(keyed, id="key", words=4, max_bits=4)
    kept = groups.where("key._row = component_id._row").select("key._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; each row is judged by itself, also without an id."""
    rows = numbered(docs)
    leaks = decontaminate.find_overlaps(rows, read_table(spark, tables_dir, "benchmark"), id="_row")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential and ``n_chars`` counted anew."""
    found = credentials.find_secrets(docs, secrets="_secrets")
    clean = found.withColumn("text", credentials.redact(F.col("text"), F.col("_secrets")))
    return clean.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
                            .cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids in place of the text."""
    ranks = bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return bpe.encode(docs, ranks).drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
