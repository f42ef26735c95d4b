"""Decoding raw topic payloads into message fields.

A payload is valid only if it is a strict JSON object: single-quoted
strings, bare NaN/Infinity, Python literals (``None``, ``True``), cut-off
and empty values are all set aside. The same expressions work on batch
and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields read from a payload; anything else in the object is ignored.
PAYLOAD_MESSAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("user_mentions", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
        ]))),
    ])),
])

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def with_decoded(df: DataFrame, value: str = "value", out: str = "msg") -> DataFrame:
    """Add ``out`` (the parsed message, null unless valid) and ``ok``.

    The parser stops after the first value it has read, so the text is
    parsed inside an object and inside a list: what follows a complete
    object can't close both. The first parse also reads the fields; one of
    another type than declared is null.
    """
    member = F.from_json(F.concat(F.lit('{"v":'), F.col(value), F.lit("}")),
                         T.StructType([T.StructField("v", PAYLOAD_MESSAGE_SCHEMA)]), STRICT_JSON)
    items = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), "array<struct<_: boolean>>", STRICT_JSON)
    alone = (F.size(items) == 1) & F.get(items, 0).isNotNull()
    return (df.withColumn(out, F.when(alone, member["v"]))
            .withColumn("ok", F.col(out).isNotNull()))


def mention_ids(msg: str = "msg") -> Column:
    """Mentioned ids in order; empty when entities or the list is missing."""
    return F.coalesce(F.col(f"{msg}.entities.user_mentions.id"), F.array().cast("array<bigint>"))
