"""Folders of comma-separated text files whose header, column order and preamble differ from file to file.

Lines are read in parallel and keep their order, columns are found by name per file, and nothing is read twice to
infer a schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _name() -> Column:
    """The name of the file that a row comes from. Spark reports it as in a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name")


def file_names(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The names of all files in ``folder`` that have any content, text or not (``file_name``)."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return found.select(_name())


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Every line of the files in ``folder``: ``file_name``, ``place`` (sorts the lines of a file) and ``line``."""
    lines = spark.read.option("pathGlobFilter", pattern).text(folder)
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    return lines.select(_name(), place.alias("place"), F.col("value").alias("line"))


def fields(line: Column | str) -> Column:
    """The fields of a line. Those in quotes may hold commas and doubled quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    return F.transform(found, lambda f: F.when(f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f))


def position(names: Column | str, wanted: Callable[[Column], Column]) -> Column:
    """Where the first name that fits lies, from 0; null if none does."""
    at = F.array_position(F.transform(names, lambda n: F.coalesce(wanted(n), F.lit(False))), True)
    return F.when(at > 0, (at - 1).cast("int"))


def with_header(lines: DataFrame, is_header: Column) -> DataFrame:
    """The lines after each file's first header line, as ``file_name``, ``place``, ``names`` and ``values``.

    Blank lines are left out. Files without a header have no rows.
    """
    first = lines.where(is_header).groupBy("file_name").agg(F.min(F.struct("place", "line")).alias("header"))
    rows = lines.where(F.trim("line") != "").join(first, "file_name").where(F.col("place") > F.col("header.place"))
    return rows.select("file_name", "place", fields("header.line").alias("names"), fields("line").alias("values"))
