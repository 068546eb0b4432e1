"""Sinks: JSON lines of positional arrays, as a chart client consumes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.sources.tables import new_version


def json_array(columns: list[str]) -> Column:
    """A JSON array of the values in column order; numbers stay numbers and NULL becomes null.

    Values go through the variant type, which keeps each value's own type when printed.
    """
    return F.to_json(F.array(*[F.col(c).cast("variant") for c in columns]))


def export_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON array per row to the text folder ``path``, as its newest version; return the lines."""
    lines = df.select(json_array(df.columns).alias("line"))
    path = new_version(path)
    lines.write.text(path)
    return df.sparkSession.read.text(path).select(F.col("value").alias("line"))
