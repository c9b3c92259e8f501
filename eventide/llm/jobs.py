"""Corpus jobs over the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (alignment, bpe, chat, credentials, decontaminate, language_model, neighbours, pages, periods, repeats,
                          repetition, simhash, toxicity)
from eventide.sources.tables import read_table


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(spark, f"{folder}/byte_bpe_50k.tiktoken")
    docs = bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       bpe.ids_sha256("token_ids").alias("ids_sha256"),
                       F.sha2(bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, and how much of it."""
    return decontaminate.find_overlaps(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by sure kind, and where all findings stand."""
    found = credentials.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(credentials.listed(base), 256).alias("base_sha256"),
                        credentials.listed(F.col("secrets")).alias("spans"))


def fold(id: str, folds: int) -> Column:
    """The part of the data that a row belongs to, from the checksum of its id."""
    return F.crc32(F.col(id).cast("string")) % folds


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_spans")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = pages.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").alias("n_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations of plain text turns and reads them back, to show that nothing is lost."""
    turns = conversations.withColumn("parts", chat.text_parts(F.col("text")))
    read = (chat.format_conversations(turns)
            .select("conv_id", "formatted", chat.read_back(F.col("formatted"), F.col("loss")).alias("read")))
    said = F.transform("read.turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    learnt = F.array_join("read.learnt", "")
    return read.select("conv_id", F.size("read.turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from four fifths of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) != 1).alias("train"))
    return language_model.score_texts(docs, "train").select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur more than once."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), length=200)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is long enough and repeats little enough to keep, with the counts behind it."""
    found = repetition.measure_repetition(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & repetition.repeats_little()).alias("kept"), "line_share", "word_shares")


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary lie over every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = alignment.read_tokenizers(spark, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = alignment.align_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizers)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, with digests of all its runs and of the text without them."""
    found = periods.collapse_runs(docs.select("doc_id", "text"))
    # the longest run comes first, of equals the one that starts first, then that of smallest period
    order = F.array_sort(F.transform("runs", lambda x: F.struct((-x["length"]).alias("less"), x["start"].alias("start"), x["period"].alias("period"))))
    line = F.array_join(F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"])), "\n")
    longest = found.withColumn("_run", F.get(order, F.lit(0)))
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_run.start").alias("start"), (-F.col("_run.less")).alias("length"),
        F.col("_run.period").alias("period"), F.floor(-1000 * F.col("_run.less") / F.col("_run.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(line, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
