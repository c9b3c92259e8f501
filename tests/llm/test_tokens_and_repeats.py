"""Whole-text operations against the tokenizer library, brute force and exact round trips."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import bpe, chat, repeats, simhash

# made-up texts with white space, control characters and repeats where operators could trip
ODD = ["", None, " ", "a  b", "a   b", "a\n  b", "a \nb", " a ", "a\n ", "it's  'the\t \t x", "x" * 3000, "日本 語  です",
       "a \u0085 b", "\x1c \x1c a", "the same words over and over again", "the same words over and over again"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(n if n % 4 else None, x, "clash") for n, x in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string")


def test_bpe_equals_the_library_and_decodes_back(spark, odd):
    import tiktoken
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("ranks", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    found = bpe.encode(odd, ranks).withColumn("back", bpe.decode(F.col("token_ids"), ranks)).collect()
    assert sorted(str(r.text) for r in found) == sorted(map(str, ODD))
    for r in found:
        assert r.token_ids == encoder.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "") and r.word == "clash"
    assert bpe.encode(odd.limit(0), ranks).count() == 0


def remaining(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {q for p in range(len(t) - length + 1) if seen[t[p:p + length]] > 1 for q in range(p, p + length)}
        out.append(bytes(x for q, x in enumerate(t) if q not in gone))
    return out


def test_repeats_equal_brute_force(spark):
    passage = "".join(chr(65 + n * 7 % 50) for n in range(230))
    texts = ["a" * 199, "a" * 200, "a" * 201, "ab" * 150, "x" + passage + "y", "z" * 90 + passage, passage[:199], "",
             "1é" * 70, "1é" * 70, "é" * 140]
    df = spark.createDataFrame([(n, x) for n, x in enumerate(texts)] + [(None, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in repeats.remove_repeats(df, block_bytes=400).collect()}
    for n, rest in enumerate(remaining([x.encode() for x in texts], 200)):
        assert bytes(found[n].kept) == rest
        assert sum(s.end - s.start for s in found[n].removed) == len(texts[n].encode()) - len(rest)
    assert bytes(found[None].kept) == b""
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_near_duplicate_groups_equal_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").limit(300)
    docs = docs.union(spark.createDataFrame([(5001, None), (5002, ""), (5003, "one two")], docs.schema))
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    ids = sorted(found)
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and ((found[a].fingerprint ^ found[b].fingerprint) & (1 << 64) - 1).bit_count() <= 4:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert {i: found[i].component_id for i in ids} == group
    assert found[5001].fingerprint == found[5002].fingerprint == 0 != found[5003].fingerprint


def test_chat_texts_read_back_with_attachments(spark):
    # made-up turns whose texts imitate the template
    said = "\\<turn user>\n</turn> <\\image>"
    part = lambda kind, text=None, ref=None, amount=None: (kind, text, ref, amount)
    rows = [(1, 0, "user", [part("text", said), part("image", ref="cat.png", amount=784.0 * 3), part("text", "<"), part("text", "turn>")]),
            (1, 1, "assistant", [part("text", said)]), (1, 1, "assistant", [part("text", said)]),
            (1, None, None, None), (2, 0, "assistant", [part("text"), part("audio", ref="a.wav", amount=2.0)])]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, "
                                     "parts array<struct<type:string,text:string,ref:string,amount:double>>")
    out = chat.format_conversations(df).withColumn("read", chat.read_back(F.col("formatted"), F.col("loss")))
    one, two = out.orderBy("conv_id").collect()
    assert [(t.role, t.text) for t in one.read.turns] == [
        ("", ""), ("user", said + "<image><turn>"), ("assistant", said), ("assistant", said)]
    assert one.read.learnt == [said, said]
    assert [(a.type, a.ref, a.tokens) for a in one.attachments] == [("image", "cat.png", 3)]
    assert two.read.learnt == ["<audio>"] and two.attachments[0].tokens == 50
    assert chat.format_conversations(df.limit(0)).count() == 0
