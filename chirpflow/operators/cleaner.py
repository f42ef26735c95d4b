"""A reusable, saveable text-cleaning pipeline stage.

``TextCleaner`` masks reposts, links and mentions, tokenizes, drops stop
words, stems, drops stems that are stop words and rejoins the rest with
single spaces. It is a plain ``Transformer`` of column expressions, so it
fits in a ``Pipeline``, runs on batch and streaming DataFrames, and saves
and loads with the pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.text import (LINK_PATTERN, LINK_PLACEHOLDER, MENTION_PATTERN,
                                      MENTION_PLACEHOLDER, REPOST_PLACEHOLDER, words)
from chirpflow.operators.vocabulary import stop_words

# The repost marker this stage masks (with its colon).
REPOST_WITH_COLON = "RT:"
# Stand-in stemmer: drop one final suffix when at least three characters remain.
STEM_PATTERN = "^(.{3,})(ing|ed|ly)$"


def stem(token: Column) -> Column:
    return F.regexp_replace(token, STEM_PATTERN, "$1")


def clean_text(text: Column, stops: list[str]) -> Column:
    masked = F.regexp_replace(
        F.regexp_replace(F.replace(text, F.lit(REPOST_WITH_COLON), F.lit(REPOST_PLACEHOLDER)),
                         LINK_PATTERN, LINK_PLACEHOLDER),
        MENTION_PATTERN, MENTION_PLACEHOLDER)
    kept = F.filter(words(masked), lambda t: ~t.isin(stops))
    stems = F.filter(F.transform(kept, stem), lambda t: ~t.isin(stops))
    return F.when(text.isNotNull(), F.array_join(stems, " "))


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                  DefaultParamsWritable):
    """Clean a text column into space-joined stems (null stays null)."""

    stopWords = Param(Params._dummy(), "stopWords", "words dropped before and after stemming",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "cleaned",
                 stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="cleaned", stopWords=stop_words())
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def getStopWords(self) -> list[str]:
        return self.getOrDefault(self.stopWords)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(),
                                  clean_text(F.col(self.getInputCol()), self.getStopWords()))
