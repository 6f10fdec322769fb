"""Detect input files that a job has not ingested yet.

Stateful jobs detect new data by file, never by row timestamp, because a file may arrive long
after the timestamps it contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from seatwise.sources.folders import Location, list_file_metadata, generate_unique_name
from seatwise.sources.inputs import locate
from seatwise.sources.schemas import Table

_LISTINGS = "listings"


@dataclass(frozen=True)
class FileChanges:
    """Changes to the input tables' files since a previous listing.

    ``new_files`` is None if there is no previous listing. ``any_withdrawn`` is true if a previously listed file
    was deleted or modified. Commit ``listing`` in the same write as the data and pass it to the next run.
    """

    listing: str
    new_files: Sequence[str] | None
    any_withdrawn: bool

    @classmethod
    def since(
        cls,
        previous_listing: str | None,
        folder: Location,
        input_dir: str,
        tables: Sequence[Table],
    ) -> FileChanges:
        """Compare the current files with ``previous_listing``, saving a new listing to ``folder`` if needed.

        Call this before reading the tables so that every listed file is read.
        """
        spark = folder.spark
        current_df = list_file_metadata(
            [locate(spark, input_dir, table) for table in tables]
        )
        new_files, any_deleted_or_modified = None, False
        if previous_listing:
            previous_df = spark.read.schema(current_df.schema).parquet(
                (folder / _LISTINGS / previous_listing).path
            )
            new_files = [
                row.file_path for row in current_df.subtract(previous_df).collect()
            ]
            any_deleted_or_modified = not previous_df.subtract(current_df).isEmpty()
            if not new_files and not any_deleted_or_modified:
                return cls(previous_listing, [], False)
        listing = generate_unique_name("files")
        current_df.write.parquet((folder / _LISTINGS / listing).path)
        return cls(listing, new_files, any_deleted_or_modified)

    @property
    def any_new(self) -> bool:
        return self.new_files != []

    def is_new(self) -> Column:
        """Return a predicate that prunes the scan to new and modified files."""
        return (
            lit(True)
            if self.new_files is None
            else col("_metadata.file_path").isin(self.new_files)
        )
