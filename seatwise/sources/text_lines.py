"""Read reseller CSV files as a table of numbered lines.

An input folder contains either a prebuilt ``csv_lines`` table or the raw files, at any depth under ``drops``
and each named after its feed, e.g. ``drops/2025-02-03/usage_monthly.csv``. Every file with ``.csv`` in its
name is read. If the name matches no feed, the entire file is quarantined as ``unknown_feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    parse_url,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from seatwise.session import broadcast_if_small, checkpointed
from seatwise.sources.folders import Location
from seatwise.sources.inputs import read_table, stream_reader, stream_table
from seatwise.sources.schemas import CSV_LINES

LANDING_FOLDER = "drops"


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all input files as a batch DataFrame."""
    landing_dir = Location(spark, input_dir) / LANDING_FOLDER
    return (
        with_line_numbers(_read_raw_lines(spark.read, landing_dir))
        if landing_dir.exists()
        else read_table(spark, input_dir, CSV_LINES)
    )


def stream_csv_lines(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive. Pass each micro-batch through ``with_line_numbers``."""
    landing_dir = Location(spark, input_dir) / LANDING_FOLDER
    if landing_dir.exists():
        return _read_raw_lines(stream_reader(spark, max_files_per_batch), landing_dir)
    return stream_table(spark, input_dir, CSV_LINES, max_files_per_batch)


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_no`` column if it is missing.

    Spark splits a large file into blocks, and lines get consecutive IDs within each block. Converting those
    IDs to line numbers sorts only one row per block, which avoids shuffling a whole file into a single task.
    """
    if "line_no" in lines_df.columns:
        return lines_df
    # The IDs depend on how this read is partitioned, so checkpoint them before using them twice.
    lines_df = checkpointed(lines_df.withColumn("id", monotonically_increasing_id()))
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("n_lines"), F.max("id").alias("last_id"))
        .select(
            "file_name", "block", (cumulative_lines - col("last_id")).alias("shift")
        )
    )
    joined_df = lines_df.join(broadcast_if_small(offsets_df), ["file_name", "block"])
    return joined_df.withColumn("line_no", col("id") + col("shift")).select(
        CSV_LINES.columns
    )


def _read_raw_lines(
    reader: DataFrameReader | DataStreamReader, landing_dir: Location
) -> DataFrame:
    raw_df = (
        reader.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.[cC][sS][vV]*")
        .text(landing_dir.path)
    )
    uri_path = parse_url("_metadata.file_path", lit("PATH"))
    path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
    return raw_df.select(
        substr(path, lit(len(landing_dir.absolute_path()) + 2)).alias("file_name"),
        regexp_replace("_metadata.file_name", r"\.csv(\.gz)?$", "").alias("feed"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
