"""Streaming ingestion of reseller CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from seatwise.operators.csv_checks import (
    QUARANTINE,
    SKIPPED,
    get_valid_rows,
    is_empty_line,
    validate_lines,
    get_rejected_rows,
    cast_lines,
)
from seatwise.sources.files import read_parquet, create_overwrite_writer
from seatwise.sources.folders import CommitLog, Location, resolve_output_folder
from seatwise.sources.schemas import SOURCE_TABLES
from seatwise.sources.text_lines import with_line_numbers, stream_csv_lines
from seatwise.streaming.job import Pacing, StreamJob


class CsvIngest(StreamJob):
    """Appends each micro-batch to a typed table per feed and to the quarantine table, in a single write.

    Each table is a ``destination=...`` partition nested under the batch's partition, which is overwritten on
    replay. The commit log records the last completed batch, and readers ignore any later batches.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._journal = CommitLog(folder)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if self.has_result() and batch_id <= self._journal.latest()["batch"]:
            return
        lines_df = cast_lines(validate_lines(with_line_numbers(batch)))
        batch_dir = self.folder / "lines" / f"batch={batch_id}"
        create_overwrite_writer(lines_df, batch_dir, "destination").parquet(
            batch_dir.path
        )
        self._journal.append({"batch": batch_id, "schema": lines_df.schema.jsonValue()})

    def has_result(self) -> bool:
        return len(self._journal) > 0

    def table(self, name: str) -> DataFrame:
        """Return a feed's typed rows or the ``quarantine`` table, across all committed batches."""
        feeds = {table.name: table for table in SOURCE_TABLES}
        return (
            get_rejected_rows(self._lines())
            if name == QUARANTINE
            else get_valid_rows(self._lines(), feeds[name])
        )

    def result(self) -> DataFrame:
        """Count the accepted, rejected and empty lines per file in the stored tables."""
        destination = col("destination")
        return (
            self._lines()
            .groupBy("file_name", "feed")
            .agg(
                count_if(~destination.isin(QUARANTINE, SKIPPED)).alias("n_accepted"),
                count_if(destination == QUARANTINE).alias("n_rejected"),
                count_if(is_empty_line()).alias("n_empty"),
            )
        )

    def _lines(self) -> DataFrame:
        last_commit = self._journal.latest()
        lines_df = read_parquet(
            self.folder / "lines",
            StructType.fromJson(last_commit["schema"]).add("batch", "long"),
        )
        return lines_df.filter(col("batch") <= last_commit["batch"])


def stream_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Ingest arriving files exactly once, appending valid rows to typed tables and quarantining invalid lines.

    All lines of one file must arrive in the same micro-batch.
    """
    job = CsvIngest(resolve_output_folder(spark, input_dir, output_dir) / "ingested")
    return job.run(
        stream_csv_lines(spark, input_dir, pacing.max_files_per_batch), pacing
    )
