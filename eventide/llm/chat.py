"""Conversations as training texts: marked turns, attachment placeholders and a loss mask."""

from __future__ import annotations

import re
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that an attachment takes up once a model has expanded its placeholder, for each unit of its
#: ``amount``: pixels of an image, seconds of an audio clip, pages of a document.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 1000.0}

TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)


def escape(text: Column) -> Column:
    """Every ``<`` gets a backslash behind it; in the template's own marks none has one."""
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def text_parts(text: Column) -> Column:
    """A plain text as a list of one content part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("amount")))


def visit(part: Column) -> Column:
    """What a content part leaves in the text: escaped text, or a placeholder for an attachment."""
    shown = F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
    for kind in TOKENS_PER_UNIT:
        shown = shown.when(part["type"] == kind, F.lit(f"<{kind}>"))
    return F.coalesce(shown, F.lit(""))


def attachment(part: Column) -> Column:
    """Reference and expanded token count of an attachment part."""
    rate = F.lit(0.0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["type"] == kind, F.lit(tokens)).otherwise(rate)
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"),
                    F.ceil(F.coalesce(part["amount"], F.lit(0.0)) * rate).alias("tokens"))


def format_conversations(df: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", learn: str = "assistant") -> DataFrame:
    """(id, formatted, loss, attachments): one training text per conversation.

    ``parts`` holds a turn's content parts: type, text, ref, amount. ``attachments`` lists them in the
    order of their placeholders. ``loss`` has start and end, in code points, of every text that a
    model learns from: the contents of turns whose role is ``learn``. Turns stand by ``turn``; turns of
    one number by role and content; a missing number comes first. Null roles, texts and lists of parts
    are empty; parts of unknown types are left out. Turns without an id form one conversation. A
    conversation is one value, so one task writes it.
    """
    content = F.coalesce(F.col(parts), F.array())
    files = F.filter(content, lambda x: x["type"].isin(*TOKENS_PER_UNIT))
    turns = df.select(F.col(id).alias("id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                      F.array_join(F.transform(content, visit), "").alias("body"),
                      F.transform(files, attachment).alias("files"))
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    turns = turns.withColumn("head", F.length(head)).withColumn("piece", F.concat(head, "body", F.lit("</turn>\n")))
    before = Window.partitionBy("id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    start = F.col("at") + F.col("head")
    whole = turns.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        "at", "piece", "files", (F.col("role") == learn).alias("learnt"), start.alias("start"),
        (start + F.length("body")).alias("end")))).alias("turns"))
    return whole.select(F.col("id").alias(id), F.array_join("turns.piece", "").alias("formatted"),
                        F.transform(F.filter("turns", lambda x: x["learnt"]),
                                    lambda x: F.struct(x["start"], x["end"])).alias("loss"),
                        F.flatten("turns.files").alias("attachments"))


def read_back(formatted: Column, loss: Column) -> Column:
    """Turns (role, text) of a formatted conversation, and the texts under its loss mask, unescaped."""
    @F.arrow_udf("turns array<struct<role:string,text:string>>, learnt array<string>")
    def parsed(texts: pa.Array, masks: pa.Array) -> pa.Array:
        turns = [[{"role": unquote_plus(r), "text": b.replace("<\\", "<")} for r, b in TURN.findall(x)]
                 for x in texts.to_pylist()]
        learnt = [[x[m["start"]:m["end"]].replace("<\\", "<") for m in spans]
                  for x, spans in zip(texts.to_pylist(), masks.to_pylist())]
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.StructArray.from_arrays([pa.array(turns, pa.list_(turn)), pa.array(learnt, pa.list_(pa.string()))],
                                          names=["turns", "learnt"])

    return parsed(formatted, loss)
