"""Jobs built from saved and reloaded pipeline stages."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RegexTokenizer, SQLTransformer, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import whitespace_tokens as ws_tokens
from eventide.functions.text import word_tokens
from eventide.operators import messages as msg
from eventide.operators.stages import EnrichStage, MessageSplitter, ShiftStage
from eventide.session import scratch_path
from eventide.sources.tables import read_table, table_path

SPLIT_TYPES = ["/ro/values", "/ci/info", "/ci/services"]
SUM_PRODUCT_SQL = ("SELECT stationId AS station_id, timestamp, pressure, temp, "
                   "pressure + temp AS v3, pressure * temp AS v4 FROM __THIS__")


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", ws_tokens(F.col("text")).alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int"))


def regex_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens (split on non-word characters) of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", word_tokens(F.col("text")).alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int"))


def document_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and document counts of every word.

    A document's words are sorted in its row, so that one differing from the word before it is the
    document's first of its kind. Only counts per word are shuffled.
    """
    words = regex_word_tokens(spark, tables_dir).select(F.array_sort("tokens").alias("word"))
    before = F.concat(F.array(F.lit(None).cast("string")), "word").alias("before")
    return (words.select("word", before).select(F.explode(F.arrays_zip("word", "before")).alias("w"))
            .where(F.col("w.word").isNotNull()).groupBy(F.col("w.word").alias("word"))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count(F.when(~F.col("w.word").eqNullSafe(F.col("w.before")), 1)).alias("docs")))


def tokenizer_chain() -> Pipeline:
    """Whitespace tokenizer, word tokenizer and a counting SQL stage, NULL text counted as 0."""
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, coalesce(text, '') AS _text FROM __THIS__"),
        Tokenizer(inputCol="_text", outputCol="_ws"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="\\W", gaps=True),
        SQLTransformer(statement=(
            "SELECT doc_id, CAST(CASE WHEN text IS NULL THEN 0 ELSE size(_ws) END AS INT) AS n_whitespace, "
            "CAST(size(_words) AS INT) AS n_words FROM __THIS__")),
    ])


def saved_tokenizer_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts from the tokenizer chain after a save and reload."""
    docs = read_table(spark, tables_dir, "documents")
    root = scratch_path(spark, "tokenizer-chain")
    chain = tokenizer_chain()
    chain.write().overwrite().save(f"{root}/pipeline")
    model = Pipeline.load(f"{root}/pipeline").fit(docs)
    model.write().overwrite().save(f"{root}/model")
    return PipelineModel.load(f"{root}/model").transform(docs)


def sql_stage_sum_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A SQL stage adding the sum and product of pressure and temp."""
    return SQLTransformer(statement=SUM_PRODUCT_SQL).transform(
        read_table(spark, tables_dir, "sensor_readings"))


def shift_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """temp shifted by 0.5 through a saved and reloaded column stage."""
    readings = read_table(spark, tables_dir, "sensor_readings")
    path = scratch_path(spark, "shift-stage")
    ShiftStage(inputCol="temp", outputCol="temp_shifted", shift=0.5).write().overwrite().save(path)
    out = ShiftStage.load(path).transform(readings)
    return out.select(F.col("stationId").alias("station_id"), "timestamp", "temp", "temp_shifted")


def splitter_pipeline(types: list[str] | None = None) -> Pipeline:
    return Pipeline(stages=[MessageSplitter(messageTypes=list(types if types is not None else SPLIT_TYPES))])


def save_and_reload_splitter(spark: SparkSession, messages: DataFrame,
                             types: list[str] | None = None) -> PipelineModel:
    """Save the unfitted and fitted splitter pipelines, reload both, return the reloaded model."""
    root = scratch_path(spark, "splitter")
    pipeline = splitter_pipeline(types)
    pipeline.write().overwrite().save(f"{root}/pipeline")
    model = Pipeline.load(f"{root}/pipeline").fit(messages)
    model.write().overwrite().save(f"{root}/model")
    return PipelineModel.load(f"{root}/model")


def splitter_stage_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox messages of the chosen types, filtered by the reloaded splitter stage."""
    messages = msg.drop_parse(msg.summary(read_table(spark, tables_dir, "device_lines")))
    model = save_and_reload_splitter(spark, messages)
    return model.transform(messages).select(*msg.SUMMARY)


def enrich_column_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed enrichment as a column stage on the record text."""
    records = read_table(spark, tables_dir, "shopper_events").select(
        "partition", "offset", F.col("value").cast("string").alias("text"))
    stage = EnrichStage(inputCol="text", outputCol="enriched",
                        networksPath=table_path(tables_dir, "geo_networks"))
    return stage.transform(records).select("partition", "offset", "enriched")
