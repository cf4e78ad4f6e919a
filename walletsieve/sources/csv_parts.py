"""History as CSV part files.

Parts are written per (source, chain_id) folder, at most ``rows`` rows per file,
each file with a header.  Values with commas, quotes or line breaks are quoted
(quotes doubled), timestamps keep microseconds and doubles are written in their
shortest exact form, so reading the parts back returns the same rows.

Part files written by other tools may order their columns differently or leave
some out.  Spark's CSV reader maps columns by position, so :func:`read_parts`
first groups the files by header, reads each group with its own header, and
unions the groups by column name.
"""

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_FORMAT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as nothing and an empty text as "".  The reader keeps them apart only
# if the text it takes for null is not the empty one.
WRITE_OPTIONS = _FORMAT | {"nullValue": "", "emptyValue": '""'}
READ_OPTIONS = _FORMAT | {"nullValue": "\u0000", "emptyValue": ""}
PART_COLUMNS = ["source", "chain_id"]


def write_parts(raw: DataFrame, path: str, rows: int = 10_000) -> None:
    """Write history rows as headed CSV parts in ``path/source=.../chain_id=...``."""
    (
        raw.hint("rebalance", *PART_COLUMNS)  # a large stream is split over tasks
        .write.mode("errorifexists")
        .options(**WRITE_OPTIONS)
        .option("maxRecordsPerFile", rows)
        .partitionBy(*PART_COLUMNS)
        .csv(path)
    )


def read_written_parts(spark: SparkSession, path: str, schema: T.StructType = SCHEMAS["history_items"]) -> DataFrame:
    """Read parts written by :func:`write_parts` (partition columns from folder names)."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path).select(*schema.fieldNames())


def _headers(spark: SparkSession, path: str) -> dict[tuple, list[str]]:
    """The CSV files under ``path`` by header; folders and files starting with ``_`` or ``.`` are not parts.

    A file's first block lies in one task and is read in order, so its first line is the one with
    the smallest row number.  Only one row per file leaves the tasks.
    """
    lines = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.csv").text(path)
    first = lines.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("row")
    )
    found = first.groupBy("file").agg(F.min_by("value", "row").alias("header"))
    groups = defaultdict(list)
    for r in found.orderBy("file").toLocalIterator():
        groups[tuple(c.strip().strip('"') for c in r.header.split(","))].append(unquote(r.file))  # Spark gives it URL-encoded
    return groups


def read_parts(spark: SparkSession, path: str, schema: T.StructType = SCHEMAS["history_items"]) -> DataFrame:
    """Union of all CSV parts under ``path`` by column name; absent columns are null.

    Each file's header is found first, by all tasks together; files with the same
    header are read together with that header's columns and types, and the
    groups are combined with ``unionByName``.  Columns not in ``schema`` are
    ignored; every row of every part is kept.
    """
    types = {f.name: f.dataType for f in schema.fields}
    result = None
    for header, files in sorted(_headers(spark, path).items()):
        cols = [c for c in header]
        group_schema = T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in cols])
        df = spark.read.schema(group_schema).options(**READ_OPTIONS).csv(files)
        df = df.select(*[c for c in cols if c in types])
        result = df if result is None else result.unionByName(df, allowMissingColumns=True)
    if result is None:
        return spark.createDataFrame([], schema)
    for f in schema.fields:
        if f.name not in result.columns:
            result = result.withColumn(f.name, F.lit(None).cast(f.dataType))
    return result.select(*schema.fieldNames())
