"""Raw response files: each file is one response body, and its path tells what it answers.

Paths are ``<folder>/zone-<zone>/<year>/<fetched_at>-<response_id>.json``.  The zone is URL-encoded with
``~`` for ``%``, which no file system or path pattern takes for something else; the time is in
microseconds, UTC.  So the unit, time and id come back exactly whatever the zone's text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATH = r"/zone-([^/]*)/(-?\d+)/(-?\d+)-(-?\d+)\.json$"
# Tasks that list folders; Spark's own limit of 10,000 makes one for nearly every folder or file, which takes
# far longer than the listing.
LISTING_TASKS = 100
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def response_path(zone: str = "zone", year: str = "year", fetched_at: str = "fetched_at",
                  response_id: str = "response_id") -> Column:
    """A response's path below its folder."""
    encoded = F.replace(F.replace(F.url_encode(F.col(zone)), F.lit("*"), F.lit("%2A")), F.lit("%"), F.lit("~"))
    return F.concat(F.lit("zone-"), encoded, F.lit("/"), F.col(year).cast("string"), F.lit("/"),
                    F.unix_micros(fetched_at).cast("string"), F.lit("-"), F.col(response_id).cast("string"), F.lit(".json"))


def _described(files: DataFrame, *more: Column) -> DataFrame:
    """What the paths tell; files of other names are left out."""
    part = lambda i: F.regexp_extract("path", PATH, i)
    return files.where(F.col("path").rlike(PATH)).select(
        part(4).cast("long").alias("response_id"), F.url_decode(F.replace(part(1), F.lit("~"), F.lit("%"))).alias("zone"),
        part(2).cast("int").alias("year"), F.timestamp_micros(part(3).cast("long")).alias("fetched_at"), *more)


def _responses(files: DataFrame) -> DataFrame:
    """Files as rows like those of a response table."""
    return _described(files, F.lit("OK").alias("fetch_state"), F.col("content").cast("string").alias("body"))


def _limit_listing(spark: SparkSession) -> None:
    """Let the session list folders with at most ``LISTING_TASKS`` tasks at a time."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if int(spark.conf.get(name)) > LISTING_TASKS:
        spark.conf.set(name, str(LISTING_TASKS))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    _limit_listing(spark)
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """The responses of ``folder`` whose files are empty.

    Spark leaves such files out when it reads, yet an empty answer may be a unit's newest.  So they are
    told by comparing its list of files with those that have a length.
    """
    files = _files(spark, folder)
    listed = _described(spark.createDataFrame([(path,) for path in files.inputFiles()], "path string"))
    return listed.join(_described(files).select("response_id", "zone", "year"), ["response_id", "zone", "year"], "left_anti")


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every response file below ``folder``; an empty file is an empty body."""
    empty = empty_files(spark, folder).withColumn("fetch_state", F.lit("OK")).withColumn("body", F.lit(""))
    return _responses(_files(spark, folder)).unionByName(empty.select("response_id", "zone", "year", "fetched_at", "fetch_state", "body"))


def stream_response_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """The files as a stream, each handed on once, oldest first; empty ones are left out."""
    _limit_listing(spark)
    return _responses(spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
                      .option("maxFilesPerTrigger", files_per_batch).load(folder))
