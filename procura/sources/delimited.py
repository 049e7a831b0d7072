"""Headed, quoted CSV: reading with a declared schema or with the types found, and writing.

Quotes inside values are doubled, values may span lines, and an empty
unquoted field is null while a quoted empty field is empty text.  Headers
are mapped to snake_case and columns are bound by that name, never by
position.  List and struct columns are written as JSON text and parsed back
on read.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.text import snake_case

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, only an unquoted empty field is null: a null marker no text uses
# keeps the quoted empty field as empty text.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0001"}

_NESTED = (T.ArrayType, T.MapType, T.StructType)


# Types a column of text may have, tried in this order, each with the values that fit it.
_WHOLE = r"-?(0|[1-9][0-9]*)"
FITS = {
    "boolean": lambda c: F.lower(c).isin("true", "false"),
    "bigint": lambda c: c.rlike(f"^{_WHOLE}$") & c.try_cast("bigint").isNotNull(),
    "double": lambda c: c.rlike(rf"^{_WHOLE}(\.[0-9]+)?$") & F.substring_index(c, ".", 1).try_cast("bigint").isNotNull(),
    "date": lambda c: c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & c.try_cast("date").isNotNull(),
    "timestamp": lambda c: c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$") & c.try_cast("timestamp").isNotNull(),
}


def column_types(raw: DataFrame) -> DataFrame:
    """``column_name, position, data_type, filled`` for each column of a table of text.

    ``data_type`` is the first of ``FITS`` that all values of the column fit, else string; a column
    without values is string.  ``filled`` counts the values.  White space is part of a value, and a
    number with a needless leading zero is text.  Every task sums up its rows in one row, and those are
    merged, so the table is read once and all of it counts.
    """
    def summary(name: str) -> Column:
        c = F.col(f"`{name}`")
        fits = F.array(*[F.coalesce(F.bool_and(F.when(c.isNotNull(), fit(c))), F.lit(False)) for fit in FITS.values()])
        return F.struct(F.lit(name).alias("column_name"), F.count(c).alias("filled"), fits.alias("fits"))

    one = raw.agg(F.array(*[summary(c) for c in raw.columns]).alias("columns")).select(F.posexplode("columns").alias("at", "c"))
    names = F.array(*[F.lit(name) for name in FITS])
    return one.select("c.column_name", (F.col("at") + 1).alias("position"),
                      F.coalesce(F.get(names, F.array_position("c.fits", True).cast("int") - 1), F.lit("string")).alias("data_type"), "c.filled")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV at ``path`` as text, with column names in snake_case."""
    raw = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").option("mode", "FAILFAST").csv(path)
    return raw.toDF(*[snake_case(c) for c in raw.columns])


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV at ``path`` and return exactly the columns of ``schema``, cast by name.

    Without a schema, all columns are returned with the types of ``column_types``.
    """
    renamed = read_raw_csv(spark, path)
    if schema is None:
        return cast_columns(renamed, column_types(renamed))
    have = set(renamed.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append((F.from_json(c, f.dataType) if isinstance(f.dataType, _NESTED) else c.cast(f.dataType))
                    .alias(f.name))
    return renamed.select(cols)


def cast_columns(raw: DataFrame, types: DataFrame) -> DataFrame:
    """A table of text with the types that ``column_types`` found for it."""
    found = {r.column_name: r.data_type for r in types.collect()}
    return raw.select([F.col(f"`{c}`").cast(found[c]).alias(c) for c in raw.columns])


def to_csv_columns(df: DataFrame) -> DataFrame:
    """List, map and struct columns as JSON text; others unchanged."""
    return df.select([F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, _NESTED) else F.col(f.name)
                      for f in df.schema.fields])


def write_table_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Write ``df`` as headed CSV folder ``path``, replacing it; ``headers`` renames columns.

    Spark's own CSV writer quotes either every field, nulls included, or none for its
    outer spaces, so the lines are put together here and written as text.
    """
    out = to_csv_columns(df)
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow([(headers or {}).get(c, c) for c in out.columns])
    first = header.getvalue()

    def headed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array([first])], ["line"])
        for batch in batches:
            yield pa.record_batch([batch.column(0)], ["line"])

    lines = out.select(F.concat_ws(",", *[_field(out[c]) for c in out.columns]).alias("line"))
    lines.mapInArrow(headed, "line string").write.mode("overwrite").text(path)


def _field(value: Column) -> Column:
    """A value as it stands in the file: quoted if empty, padded or holding a comma, quote mark or line end; nothing for null."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'^$|^\s|\s$|[",\r\n]'), quoted).otherwise(text), F.lit(""))
