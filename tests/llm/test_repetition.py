"""Repetition measures against a word-by-word count, and the verdict on made-up texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from eventide.llm import jobs, repetition

WHITE = " \t\n\v\f\r"


def repeated(words, n, later):
    """Words in sequences of ``n`` that occur again; with ``later``, only in those that follow an equal one."""
    windows = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
    count, seen, inside = Counter(windows), set(), set()
    for i, w in enumerate(windows):
        if count[w] > 1 and (w in seen or not later):
            inside |= set(range(i, i + n))
        seen.add(w)
    return inside


def expected(text):
    text = text or ""
    words = "".join(" " if c in WHITE else c for c in text).split(" ")
    words = [w for w in words if w]
    chars = sum(map(len, words))
    lines = text.split("\n")
    again = [x for i, x in enumerate(lines) if x.strip(WHITE) and x in lines[:i]]
    shares = [sum(len(words[i]) for i in repeated(words, n, True)) / max(chars, 1) for n in repetition.WORD_SHARES]
    return (len(words), chars, sum(c in "#*$%&|<>" for c in text), len(again), len(repeated(words, 3, False)),
            round(sum(map(len, again)) / max(len(text), 1), 9), [round(x, 9) for x in shares])


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    # made-up texts with few words, so that much of them repeats
    texts = ["".join(rng.choice(["a", "bé", "#c", "日本", "x y"]) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(size))
             for size in (1, 2, 5, 9, 10, 11, 40, 40, 200, 3000)]
    texts += [None, "", " ", "\n\n\n", "a", "a a a", "one line\none line\none line", " \n \nx\nx", texts[6]]
    df = spark.createDataFrame([(n if n % 3 else None, x, 7) for n, x in enumerate(texts)], "doc_id long, text string, n_words int")
    found = repetition.measure_repetition(df).collect()
    plain = [(r.text, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, round(r.line_share, 9),
              [round(x, 9) for x in r.word_shares]) for r in found]
    assert sorted(map(str, plain)) == sorted(str((x, *expected(x))) for x in texts)
    assert repetition.measure_repetition(df.limit(0)).count() == 0


def test_texts_that_repeat_much_are_refused(spark, tmp_path):
    plain = " ".join(f"word{n}" for n in range(100))
    part = " ".join(f"part{n}" for n in range(12))
    texts = [plain, plain + "\n" + part + "\n" + part, plain + (" x" + part) * 5, "too short", None, "so it goes on " * 30]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.base_failed, r.kept) for r in jobs.document_quality(spark, str(tmp_path)).collect()}
    assert found == {0: (False, True), 1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False), 5: (True, False)}
    few = repetition.measure_repetition(df).where(repetition.repeats_little({10: 0.05})).where(F.length("text") > 100)
    assert [r.doc_id for r in few.collect()] == [0]
