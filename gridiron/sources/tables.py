"""Table readers.

Tables live under a root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files).  Reads use the declared schema, so no inference pass
runs and a column missing from older files reads as NULL.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridiron.sources.parallel import for_each
from gridiron.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (Parquet).

    A column that some files or all of them lack is NULL in their rows; see
    :func:`has_column` for jobs that must know whether it exists at all.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def has_column(spark: SparkSession, root: str, name: str, column: str) -> bool:
    """Whether any file of the table has the column.

    Usually the first footer answers; only if it lacks the column are the
    footers of all files read, by a Spark job.
    """
    path = table_path(root, name)
    return column in spark.read.parquet(path).columns or column in spark.read.option("mergeSchema", True).parquet(path).columns


def column_name(header: str) -> str:
    """The column that a printed header names: ``Passing Yards`` is ``passing_yards``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def read_csv_game_log(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read game-log CSV files, matching columns by their header line.

    ``path`` is a file or a folder.  Headers may be in any order and differ
    from file to file; case and outer white space do not matter.  With a
    schema the result has exactly its columns and types: a column that a file
    lacks is NULL in its rows, a header that the schema lacks is left out, and
    a cell that is no value of its type is NULL.  Without one, all columns are text.

    Cells keep their text, line breaks and outer white space included; an
    empty cell is NULL.  Files are planned together by header, after reading
    the first line of each.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    files = sorted(spark.read.text(path).inputFiles())
    headers: dict[tuple[str, ...], list[str]] = {}
    for file, names in zip(files, for_each(files, lambda f: tuple(spark.read.option("header", True).option("escape", '"').csv(f).columns))):
        headers.setdefault(names, []).append(file)
    parts = []
    for names, own in headers.items():
        text = StructType([StructField(column_name(n), StringType()) for n in names])
        cells = reader.schema(text).csv(own)
        parts.append(cells.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in cells.columns]))
    if not parts:
        return spark.createDataFrame([], schema or StructType())
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if schema is None:
        return rows
    absent = F.lit(None).cast("string")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else absent).try_cast(f.dataType).alias(f.name) for f in schema.fields])
