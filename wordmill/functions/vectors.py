"""Expressions that build MLlib's input."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """An MLlib vector from ascending ``indices``.

    No cast leads to that type, but parsing JSON does, and unlike a UDF it stays in the JVM.
    """
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    as_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]
