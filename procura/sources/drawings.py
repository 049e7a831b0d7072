"""Listing the drawing files of a folder as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.text import file_name


def list_drawings(spark: SparkSession, path: str, glob: str = "*.dxf") -> DataFrame:
    """``path, size_bytes, modified_at, file_name`` of every drawing file below ``path``; contents are not read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
                        file_name("path").alias("file_name"))
