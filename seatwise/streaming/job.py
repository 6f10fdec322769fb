"""Base class and helpers for starting streaming jobs, resuming them and reading their results."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seatwise.operators.deliveries import union_deliveries
from seatwise.session import create_literal_df
from seatwise.sources.folders import Location
from seatwise.sources.inputs import stream_table
from seatwise.sources.schemas import Feed

log = logging.getLogger(__name__)

BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class Pacing:
    """Trigger interval and batch size limit for a streaming job.

    By default the job processes all available files and exits, to be restarted by a scheduler. Setting
    ``every`` to an interval such as ``"10 minutes"`` keeps it running on a processing-time trigger.
    """

    every: str | None = None
    max_files_per_batch: int | None = None


class StreamJob(ABC):
    """A streaming job that stores its tables and Spark checkpoint under ``folder``."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since Spark may replay the last batch after a restart."""

    @abstractmethod
    def has_result(self) -> bool:
        """Return whether at least one batch has been committed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, trigger_config: Pacing = Pacing()
    ) -> StreamingQuery:
        """Start the query in the background, resuming from this folder's checkpoint."""
        trigger = (
            {"processingTime": trigger_config.every}
            if trigger_config.every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(self._absorb_and_log).trigger(
            **trigger
        )
        return writer.option(
            "checkpointLocation", (self.folder / "_checkpoint").path
        ).start()

    def run(self, stream_df: DataFrame, trigger_config: Pacing = Pacing()) -> DataFrame:
        """Run until the query terminates and return the result, which is empty if no data has arrived."""
        self.start(stream_df, trigger_config).awaitTermination()
        if not self.has_result():
            self.absorb(
                create_literal_df(self.folder.spark, [], stream_df.schema),
                BEFORE_FIRST_BATCH,
            )
        return self.result()

    def _absorb_and_log(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        self.absorb(batch, batch_id)
        log.info(
            "Took batch %d into %s in %.1f s",
            batch_id,
            self.folder.path,
            time.monotonic() - start_time,
        )


def stream_deliveries(
    spark: SparkSession, input_dir: str, feeds: Iterable[Feed], trigger_config: Pacing
) -> DataFrame:
    """Union the given feeds into a single streaming DataFrame."""
    return union_deliveries(
        {
            feed: stream_table(
                spark, input_dir, feed, trigger_config.max_files_per_batch
            )
            for feed in feeds
        }
    )
