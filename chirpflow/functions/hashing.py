"""Stable per-row random draws and hash-built values.

Spark's ``rand``, ``sample`` and ``randomSplit`` depend on how rows are
partitioned, so reruns on another cluster keep other rows. Here the draw
is a function of a row key and a salt only: ``u`` is the first 8 hex
digits of ``md5(salt ':' key)`` read as an integer over 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AVATAR_BASE = "https://www.gravatar.com/avatar/"


def uniform(key: Column, salt: str) -> Column:
    """A draw in [0, 1) fixed by ``key`` and ``salt``."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)


def with_row_key(df: DataFrame, name: str = "_row_key") -> DataFrame:
    """Add a key that tells every input row apart, repeated rows included.

    The key is a hash of the row's content and its number among identical
    rows, so it depends neither on partitioning nor on how rows are stored.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .withColumn(name, F.concat_ws("#", F.md5(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})),
                                          F.col("_copy").cast("string")))
            .drop("_copies", "_copy"))


def avatar_url(email: Column | str, size: int = 128) -> Column:
    """Gravatar-style URL from the MD5 of the lower-cased email."""
    c = F.col(email) if isinstance(email, str) else email
    return F.concat(F.lit(AVATAR_BASE), F.md5(F.lower(c)),
                    F.lit(f"?d=identicon&s={int(size)}"))
