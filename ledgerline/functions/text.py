"""Text normalization that Spark's built-ins cannot express (Unicode normal forms)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(value: str | None) -> str | None:
    """NFC, trimmed, inner white space collapsed to one space, full Unicode lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", value).split()).lower())


def _make_udf():
    # Built inside a function so the UDF is shipped by value and needs only the
    # standard library on the executors, not this package.
    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: ud.normalize("NFC", " ".join(ud.normalize("NFC", v).split()).lower()), na_action="ignore")

    return F.pandas_udf(normalize, "string")


def normalize_name(col: Column) -> Column:
    """Vectorized (Arrow-batched) name normalization for grouping look-alike names."""
    return _make_udf()(col)
