"""Finding benchmark passages in training texts, with substituted words, by spaced seeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word positions that a seed looks at. Those it leaves out may differ.
SEEDS = ((0, 1, 2, 4, 5, 7), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7))

SPAN = 1 + max(map(max, SEEDS))

#: Seeds of test items that one pass over the documents looks for: a broadcast of about 100 MB.
SEEDS_IN_A_PASS = 2_000_000


def word_list(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for a null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def _seeds(df: DataFrame, *keep: str) -> DataFrame:
    """A row for each place ``at`` in ``words`` and each seed, with the hash of the words it looks at."""
    last = F.size("words") - SPAN
    places = df.select(*keep, "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    return places.select(*keep, "words", "at", F.explode(F.array(*[
        F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + i) for i in seed]) for n, seed in enumerate(SEEDS)])).alias("seed"))


def _first_places(seeds: DataFrame, key: str, slack: int) -> DataFrame:
    """(key, seed, at): of places with the same words up to ``slack`` before and after the seed, the first.

    All windows around such places are alike, so one of them stands for the others. Without this, two
    texts that repeat one word would meet in as many rows as the product of their lengths.
    """
    before = F.least(F.col("at"), F.lit(slack))
    around = F.xxhash64(before, F.slice("words", F.col("at") - before + 1, before + SPAN + slack))
    return seeds.groupBy(key, "seed", around.alias("around")).agg(F.min("at").alias("at")).drop("around")


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often the result reads it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def find_overlaps(docs: DataFrame, tests: DataFrame, id: str = "doc_id", text: str = "text",
                  test_id: str = "item_id", test_text: str = "text", words: int = 13,
                  least: float = 0.8) -> DataFrame:
    """(id, test_id, n_words, agreement): documents that hold a passage of a test item.

    A seed hashes six of eight neighbouring words. Where a document and an item share seeds at one
    offset, the item is laid over the document's words there. The pair is reported if at least the
    share ``least`` of the words are the same, either from the first shared seed to the last or in any
    ``words`` neighbouring words around them (the whole item if it is shorter). Where a text repeats itself, the
    first of its equal passages is judged, and ``n_words`` may fall short of all that agrees. Items of fewer than eight words are too
    short to tell and are never reported; null texts have no words. Repeated rows of either table
    give one row. Test seeds go out by broadcast, in several passes if they are many.
    """
    docs = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    tests = tests.select(F.col(test_id).alias("test"), word_list(F.col(test_text)).alias("words")).distinct()
    tests = tests.withColumn("item", F.xxhash64("words"))
    total = tests.agg(F.sum(F.size("words")) * len(SEEDS)).first()[0] or 0
    passes = int(total // SEEDS_IN_A_PASS + 1)

    slack = max(words, SPAN) - SPAN

    def hits(part: int) -> DataFrame:
        items = tests.where(F.pmod("item", F.lit(passes)) == part).dropDuplicates(["item"])
        seeds = _first_places(_seeds(items, "item"), "item", slack).withColumnRenamed("at", "place")
        read = _seeds(docs.select("doc", word_list(F.col("text")).alias("words")), "doc")
        known = read.join(F.broadcast(seeds.select("seed").distinct()), "seed", "left_semi")
        return _first_places(known, "doc", slack).join(F.broadcast(seeds), "seed")

    found = (reduce(DataFrame.unionByName, map(hits, range(passes)))
             .groupBy("doc", "item", (F.col("at") - F.col("place")).alias("offset"))
             .agg(F.min("place").alias("first"), (F.max("place") + SPAN).alias("end")))
    window = F.least(F.lit(max(words, SPAN)), F.size("words"))
    laid = (found.join(tests, "item")
            .select("doc", "test", "offset", "first", "end", window.alias("window"), F.col("words").alias("passage"),
                    F.greatest(F.col("first") + SPAN - window, F.lit(0)).alias("begin"),
                    F.least(F.col("end") - SPAN + window, F.size("words")).alias("stop")))
    both = laid.join(docs.withColumnRenamed("doc", "of"), F.col("doc").eqNullSafe(F.col("of")))

    def judged(same: Column, start: Column, length: Column) -> Column:
        right = F.size(F.filter(F.slice(same, start + 1, length), lambda x: x))
        return F.struct((right / length).alias("agreement"), length.alias("n_words"))

    def best(same: Column) -> Column:
        length = F.col("end") - F.col("first")
        windows = F.transform(F.sequence(F.lit(0), F.size(same) - F.col("window")), lambda i: judged(same, i, F.col("window")))
        return _let(judged(same, F.col("first") - F.col("begin"), length), lambda whole: F.when(
            (length >= F.col("window")) & (whole["agreement"] >= least), whole).otherwise(F.array_max(windows)))

    same = _let(word_list(F.col("text")), lambda own: F.transform(F.sequence("begin", F.col("stop") - 1), lambda i: F.get(
        "passage", i).eqNullSafe(F.when(F.col("offset") + i >= 0, F.get(own, F.col("offset") + i)))))
    return (both.select("doc", "test", _let(same, best).alias("best"))
            .where(F.col("best.agreement") >= least).groupBy("doc", "test").agg(F.max("best").alias("best"))
            .select(F.col("doc").alias(id), F.col("test").alias(test_id), "best.n_words", "best.agreement"))
