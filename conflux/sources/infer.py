"""Type inference for text columns in one aggregate pass.

A column becomes ``bigint`` when every non-NULL value is an integer in
range, else ``double`` when every one is a decimal number, else ``date`` when
every one is a yyyy-MM-dd date, else ``boolean`` when every one is true or
false in any case; otherwise it stays text. All counts come from one aggregate (partial per task), so
only one small row per table reaches the driver; the casts are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def infer_types(df: DataFrame) -> DataFrame:
    """Cast every string column of ``df`` to the narrowest of bigint, double, date, boolean or string."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not text_cols:
        return df
    aggs = []
    for i, name in enumerate(text_cols):
        c = F.col(f"`{name}`")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count(F.when(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(), 1)).alias(f"i{i}"),
            F.count(F.when(c.rlike(DECIMAL_PATTERN), 1)).alias(f"d{i}"),
            F.count(F.when(c.rlike(DATE_PATTERN) & c.try_cast("date").isNotNull(), 1)).alias(f"t{i}"),
            F.count(F.when(F.lower(c).isin("true", "false"), 1)).alias(f"b{i}"),
        ]
    counts = df.agg(*aggs).first()
    types = {}
    for i, name in enumerate(text_cols):
        n = counts[f"n{i}"]
        if n == 0:
            types[name] = "string"
        elif counts[f"i{i}"] == n:
            types[name] = "bigint"
        elif counts[f"d{i}"] == n:
            types[name] = "double"
        elif counts[f"t{i}"] == n:
            types[name] = "date"
        elif counts[f"b{i}"] == n:
            types[name] = "boolean"
        else:
            types[name] = "string"
    return df.select(
        *[
            (F.col(f"`{f.name}`").try_cast(types[f.name]) if f.name in types and types[f.name] != "string" else F.col(f"`{f.name}`")).alias(f.name)
            for f in df.schema.fields
        ]
    )
