"""Run a plain function over a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_struct(describe: Callable[[str], tuple], schema: str, text: Column | str = "text") -> Column:
    """A struct column holding ``describe(text)`` for every row.

    ``schema`` lists the fields as DDL. Other columns stay in the JVM. A
    null text counts as an empty one.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(t) for t in texts], columns=names)

    return run(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
