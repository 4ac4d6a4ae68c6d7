"""Headered CSV trip files.

Columns are bound by the header *name*, never by position.  Files whose headers
differ are read in groups of equal headers and united by name.  Quotes inside a
field are doubled, as exports write them.  A line break inside a field needs
the option ``multiLine``, which is off as it keeps large files from being split.
Typing is a separate, total step by column name, so a bad value becomes null
and never fails the read.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ridelens.functions.numbers import parse_decimal
from ridelens.sources.schemas import TRIP_SCHEMA

QUOTING = {"quote": '"', "escape": '"'}
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
HEADERS_AT_ONCE = 32


def headers(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path`` by their column names; only first lines are read."""
    jvm = spark._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(spark._jsc.hadoopConfiguration())
    for name, value in (options or {}).items():
        conf.set(name, value)

    def first_line(uri: str) -> tuple[str, tuple[str, ...]]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = file.getFileSystem(conf).open(file)
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        return file.toString(), tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())) if line else ()

    found = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, names in pool.map(first_line, spark.read.options(**(options or {})).text(path).inputFiles()):
            if names:
                found[names].append(file)
    return found


def read_csv_text(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Every column of headered CSV as (nullable) text.

    An empty field is null; strings such as ``NA`` stay text.  A column that only
    some files have is null in the others.  Files without any line are skipped.
    """
    reader = spark.read.options(**QUOTING).options(**(options or {})).option("header", True).option("enforceSchema", False)
    groups = headers(spark, path, options)
    parts = [reader.schema(StructType([StructField(n, StringType(), True) for n in names])).csv(path if len(groups) == 1 else files)
             for names, files in sorted(groups.items())]
    if not parts:
        return spark.createDataFrame([], StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _typed(text: Column, kind: object) -> Column:
    """Text as ``kind``; what does not read as such a value is null.  Java literals such as ``1d`` are no numbers."""
    trimmed = F.trim(text)
    if isinstance(kind, DoubleType):
        return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast(kind)).otherwise(parse_decimal(text))
    return text if isinstance(kind, StringType) else trimmed.try_cast(kind)


def type_by_name(text: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, converted to their types.

    Missing columns become nulls of the right type, so a narrower file still
    yields the full schema.
    """
    present = set(text.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(_typed(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return text.select(cols)


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Trip CSV files with every column as text, in the canonical column order."""
    text = read_csv_text(spark, path)
    names = columns or [f.name for f in TRIP_SCHEMA.fields]
    present = set(text.columns)
    return text.select([F.col(n) if n in present else F.lit(None).cast("string").alias(n) for n in names])


def typed_csv_scan(spark: SparkSession, path: str, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Trip CSV files typed by column name; unreadable values become null."""
    return type_by_name(read_csv_text(spark, path), schema)
