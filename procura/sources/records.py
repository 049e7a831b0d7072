"""JSON documents, each one record over any number of lines, with keys in any case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.text import snake_case

# The record separator of JSON text sequences (RFC 7464), which no JSON document can hold unescaped.
SEPARATOR = "\x1e"


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read multi-line JSON documents, map keys to snake_case and cast to ``schema``.

    A file holds one document, or many that are parted by ``SEPARATOR``; such a file can be large,
    as several tasks read it.
    Dates are parsed from ``yyyy-MM-dd`` text; lists keep their order and repeats.
    """
    raw = spark.read.option("lineSep", SEPARATOR).option("mode", "FAILFAST").json(path)
    renamed = raw.toDF(*[snake_case(c) for c in raw.columns])
    have = {f.name: f.dataType for f in renamed.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) and isinstance(have[f.name],
                                                                                    T.StringType):
            # A key that is null in every document is inferred as text.
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.to_date(F.col(f.name).cast("string"), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return renamed.select(cols)
