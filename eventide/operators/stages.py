"""Reusable pipeline stages (``pyspark.ml`` Transformers) built on column expressions.

All stages save and load with Spark ML's default param persistence, alone or inside a
``Pipeline`` / ``PipelineModel``, and they work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from eventide.operators import messages as msg


class MessageSplitter(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keep messages whose resource is one of ``messageTypes``; the schema is unchanged.

    The type list is required; an empty list keeps nothing.
    """

    messageTypes = Param(Params._dummy(), "messageTypes", "message types (resources) to keep",
                         typeConverter=TypeConverters.toListString)
    resourceCol = Param(Params._dummy(), "resourceCol", "column holding the message resource",
                        typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, messageTypes=None, resourceCol="resource"):
        super().__init__()
        self._setDefault(resourceCol="resource")
        self._set(**self._input_kwargs)

    def setMessageTypes(self, value):
        return self._set(messageTypes=value)

    def getMessageTypes(self):
        return self.getOrDefault(self.messageTypes)

    def getResourceCol(self):
        return self.getOrDefault(self.resourceCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.isDefined(self.messageTypes):
            raise ValueError("messageTypes must be set")
        return msg.split_by_types(dataset, self.getMessageTypes(), self.getResourceCol())


class ShiftStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Append ``outputCol = inputCol + shift`` for a double column; reject other input types."""

    shift = Param(Params._dummy(), "shift", "constant added to the input",
                  typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, shift=0.0):
        super().__init__()
        self._setDefault(shift=0.0)
        self._set(**self._input_kwargs)

    def getShift(self):
        return self.getOrDefault(self.shift)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        src, dst = self.getInputCol(), self.getOutputCol()
        kind = dataset.schema[src].dataType
        if not isinstance(kind, DoubleType):
            raise TypeError(f"input column {src} must be double, not {kind.simpleString()}")
        if dst in dataset.columns:
            raise ValueError(f"output column {dst} already exists")
        return dataset.withColumn(dst, F.col(src) + F.lit(self.getShift()))


class EnrichStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Append the enriched JSON (or ``{"error", "raw"}``) of a JSON text column.

    ``networksPath`` names the Parquet address table; it is read when the stage is applied, and a
    missing table fails before any row is produced.
    """

    networksPath = Param(Params._dummy(), "networksPath", "Parquet table of address networks",
                         typeConverter=TypeConverters.toString)
    mode = Param(Params._dummy(), "mode", "'typed' or 'open'", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, networksPath=None, mode="typed"):
        super().__init__()
        self._setDefault(mode="typed")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from eventide.operators import enrichment, geo
        src, dst = self.getInputCol(), self.getOutputCol()
        kind = dataset.schema[src].dataType
        if not isinstance(kind, StringType):
            raise TypeError(f"input column {src} must be string, not {kind.simpleString()}")
        if dst in dataset.columns:
            raise ValueError(f"output column {dst} already exists")
        spark = dataset.sparkSession
        nets = geo.materialize(geo.address_ranges(geo.prepare_networks(spark.read.parquet(self.getOrDefault(self.networksPath)))))
        # the lookup adds columns of its own, so the input's stay packed until it is done
        packed = dataset.select(F.struct(*[F.col(f"`{c}`") for c in dataset.columns]).alias("_row"), F.col(src).alias("value"))
        return enrichment.enrich(packed, nets, self.getOrDefault(self.mode)).select("_row.*", F.col("value").alias(dst))
