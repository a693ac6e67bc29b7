"""The CSV generation archive: one folder of files per unit.

Two layouts exist: the legacy ``.../<zone>/<year>.csv`` and Spark's partitioned
``.../zone=<zone>/year=<year>/part-*.csv``.  Every file has a header whose first
column is the unnamed row index; fields with commas, quotes, line breaks or
edge spaces are double-quoted with ``""`` escapes, and an empty field is null.

Files are read as whole texts (``wholetext``), one row per file, and split into
records JVM-side: a regular expression cuts records at line breaks outside
quotes, then ``from_csv`` parses each record.  No Python runs per row.

Writes use the CSV writer with ``partitionBy("zone", "year")`` and dynamic
partition overwrite, so only the units present in a write are replaced.  A
unit written with no rows gets a header-only file from a second write, since
Spark creates no folder for an empty partition.
Timestamps are written and read as ``yyyy-MM-dd HH:mm:ss`` UTC text, whatever
the session time zone is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.paths import archive_layout, path_year, path_zone
from gridseries.functions.timestamps import format_utc, parse_utc

ARCHIVE_FIELDS = ["row_index", "production_type", "plant_name", "quantity", "unit", "timestamp"]
ARCHIVE_TEXT_SCHEMA = ", ".join(f"{c} string" for c in ARCHIVE_FIELDS)
ARCHIVE_SCHEMA = ("row_index bigint, production_type string, plant_name string, quantity double, "
                  "unit string, timestamp timestamp")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Tables other than the generation archive may have times with fractions of a second.
FRACTION = "[.SSSSSS]"

# One CSV record: runs of characters other than quote and line break, or quoted
# sections (a doubled quote inside is two adjacent quoted sections).
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading: an unquoted empty field is null, a quoted one ("") the empty string.
# The null marker is set to a character that never occurs in the data so that
# the parser's empty-string value is not also taken for null.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_records(text: Column | str) -> Column:
    """Array of the CSV records of a whole file text, header first."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(RECORD_PATTERN), 0)


def data_record_count(text: Column | str) -> Column:
    """Number of data records in a file text (the header is not counted)."""
    return F.greatest(F.size(csv_records(text)) - 1, F.lit(0)).cast("long")


def typed_archive_row(record: Column) -> list[Column]:
    """Columns of one parsed archive record, typed."""
    r = F.from_csv(record, ARCHIVE_TEXT_SCHEMA, {"escape": '"'})
    return [
        r["row_index"].try_cast("bigint").alias("row_index"),
        r["production_type"].alias("production_type"),
        r["plant_name"].alias("plant_name"),
        r["quantity"].try_cast("double").alias("quantity"),
        r["unit"].alias("unit"),
        parse_utc(r["timestamp"], TIMESTAMP_FORMAT).alias("timestamp"),
    ]


def describe_files(files: DataFrame) -> DataFrame:
    """Per file: layout, zone and year from its path, and its data-row count."""
    return files.select(
        "file_path",
        archive_layout("file_path").alias("layout"),
        path_zone("file_path").alias("zone"),
        path_year("file_path").alias("year"),
        data_record_count("csv_text").alias("n_rows"),
        *[c for c in files.columns if c not in ("file_path", "csv_text")],
    ).withColumn("header_only", F.col("n_rows") == 0)


def parse_archive_files(files: DataFrame) -> DataFrame:
    """Rows of every file of a (file_path, csv_text) table, typed, with zone and year
    from the path.  Header-only files give no rows; repeated units all stay."""
    exploded = files.select(
        "file_path", path_zone("file_path").alias("zone"), path_year("file_path").alias("year"),
        F.posexplode(csv_records("csv_text")).alias("_pos", "_rec"))
    return (exploded.where(F.col("_pos") > 0)
            .select("file_path", "zone", "year", *typed_archive_row(F.col("_rec"))))


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path`` as (file_path, csv_text, modified_at)."""
    df = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("value").alias("csv_text"),
                     F.col("_metadata.file_modification_time").alias("modified_at"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of every archive file below ``path`` (either layout)."""
    return parse_archive_files(read_archive_files(spark, path))


def write_units(rows: DataFrame, path: str, empty_units: DataFrame | None = None,
                rows_per_file: int = 1_000_000) -> None:
    """Replace the partitions of the units in ``rows`` (and of ``empty_units``,
    which get a header-only file); other units' files are left untouched.

    A unit is cut into blocks of ``rows_per_file`` row numbers, each written by one task as
    one sorted file.  So a large unit is written by many tasks, and the number of files
    follows the rows and units, not the tasks.
    """
    out = (rows.repartition("zone", "year", F.floor(F.col("row_index") / rows_per_file))
           .sortWithinPartitions("zone", "year", "row_index")
           .select("zone", "year", F.col("row_index").alias(""), *ARCHIVE_FIELDS[1:-1],
                   format_utc("timestamp").alias("timestamp")))
    (out.write.partitionBy("zone", "year").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", rows_per_file)
     .options(**CSV_WRITE_OPTIONS).csv(path))
    if empty_units is not None:
        header = [F.lit(None).cast("string").alias("_0"), *[F.lit(c).alias(c) for c in ARCHIVE_FIELDS[1:]]]
        (empty_units.select("zone", "year", *header).write.partitionBy("zone", "year").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").csv(path))


def read_units(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned archive back with the archive schema (zone stays text)."""
    schema = ARCHIVE_SCHEMA.replace("timestamp timestamp", "timestamp string") + ", zone string, year int"
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select("zone", "year", *ARCHIVE_FIELDS[:-1],
                     parse_utc("timestamp", TIMESTAMP_FORMAT).alias("timestamp"))


def _exact_time(name: str) -> Column:
    """UTC text of a timestamp, with its microseconds unless they are 0."""
    micros = F.pmod(F.unix_micros(F.col(f"`{name}`")), F.lit(1_000_000))
    fraction = F.when(micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise("")
    return F.concat(format_utc(F.col(f"`{name}`")), fraction)


def _csv_field(name: str, dtype: str) -> Column:
    """A value as CSV text: null is an empty field; text that needs it is quoted."""
    value = _exact_time(name) if dtype == "timestamp" else F.col(f"`{name}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike(r'^$|^\s|\s$|[,"\r\n]'), quoted).otherwise(value), F.lit(""))


def write_csv(df: DataFrame, path: str, index_column: str | None = None) -> None:
    """Write any table of plain columns as CSV with a header (folders created, target overwritten).

    Text with a comma, quote, line break or white space at an edge is quoted, and so is empty
    text; null is an empty field.  With ``index_column`` that column is written first under an
    empty name, like an unnamed row index.  In a table of a single column a null is an empty
    line, which readers skip; such a table needs an index column.

    The CSV writer cannot quote by these rules, so lines are put together as expressions.  The
    first line a task writes carries the header.
    """
    types = dict(df.dtypes)
    names = df.columns if index_column is None else [index_column, *[c for c in df.columns if c != index_column]]
    titles = ["" if c == index_column else c for c in names]
    header = ",".join('"' + t.replace('"', '""') + '"' if re.search(r'^\s|\s$|[,"\r\n]', t) else t for t in titles)
    lines = df.select(F.concat_ws(",", *[_csv_field(c, types[c]) for c in names]).alias("line"))
    first_of_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = lines.select(F.when(first_of_task, F.concat(F.lit(header + "\n"), "line")).otherwise(F.col("line")).alias("line"))
    if df.isEmpty():
        lines = df.sparkSession.range(1).select(F.lit(header).alias("line"))
    lines.write.mode("overwrite").text(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv`` back with an explicit schema (timestamps as UTC)."""
    from pyspark.sql.types import StructType, TimestampType

    struct = StructType.fromDDL(schema)
    times = [f.name for f in struct.fields if isinstance(f.dataType, TimestampType)]
    text_schema = ", ".join(f"`{f.name}` {'string' if f.name in times else f.dataType.simpleString()}"
                            for f in struct.fields)
    df = spark.read.schema(text_schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[parse_utc(c, TIMESTAMP_FORMAT + FRACTION).alias(c) if c in times else F.col(f"`{c}`")
                       for c in df.columns])
