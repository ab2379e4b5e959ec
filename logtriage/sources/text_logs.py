"""Readers for raw log files, plain or compressed. A path may be a file, a folder or a glob."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtriage.formats import SECTION_PREFIX
from logtriage.functions.sections import split_sections


def read_rm_log(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line into ``value``. Only a newline ends a line; a lone carriage return does not."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def read_container_records(spark: SparkSession, path: str) -> DataFrame:
    """Read aggregated log files into ``value``, one row per section.

    The section prefix is the record delimiter, so an uncompressed file of any size is read in parallel and never fully
    loaded into memory. The reader misses delimiters interrupted by a carriage return, so the few records that contain
    a carriage return are split again.
    """
    records = spark.read.text(
        path, lineSep=f"\n{SECTION_PREFIX}", recursiveFileLookup=True
    )
    sections = F.when(F.col("value").contains("\r"), split_sections("value")).otherwise(
        F.array("value")
    )
    return records.select(F.explode(sections).alias("value"))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a text report into ``block_text``, one row per block."""
    delimiter = "\n\n\n"
    return spark.read.text(path, lineSep=delimiter).select(
        F.concat("value", F.lit(delimiter)).alias("block_text")
    )
