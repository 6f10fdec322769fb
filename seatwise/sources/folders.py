"""Path utilities for Hadoop-compatible file systems, and a commit log that tracks completed work."""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from seatwise.errors import OutputError
from seatwise.session import get_shared_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isDirectory()

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and host, so that equivalent paths compare equal."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString().rstrip("/")

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().getPath().rstrip("/")

    def children(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        return (
            [entry.getPath().getName() for entry in file_system.listStatus(path)]
            if self.exists()
            else []
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(
                f"Could not create {self.path}; is another run writing here?"
            )

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class CommitLog:
    """An append-only log of numbered JSON entries, each written after the work it describes completes.

    Work without an entry is uncommitted, which lets a restarted job distinguish complete output from
    partial output. Supports one writer at a time and any number of readers.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder / "_journal"
        names = [name for name in self._folder.children() if name.endswith(".json")]
        self._length = max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )

    def __len__(self) -> int:
        while self._entry(self._length + 1).exists():
            self._length += 1
        return self._length

    def latest(self, back: int = 0) -> dict[str, Any]:
        """Return the latest entry, or the one ``back`` entries before it; an empty dict if there is none."""
        sequence_number = len(self) - back
        return (
            json.loads(self._entry(sequence_number).read_text())
            if sequence_number > 0
            else {}
        )

    def append(self, entry: dict[str, Any]) -> None:
        self._entry(len(self) + 1).create_text(json.dumps(entry, indent=2))

    def _entry(self, sequence_number: int) -> Location:
        return self._folder / f"{sequence_number:08d}.json"


def pin_rules(folder: Location, rules: object) -> None:
    """Record the rules used to build the state in ``folder``, and raise if a later run uses different ones.

    Incremental jobs reprocess only changed rows, so changing the rules would silently mix old and new results.
    """
    rules_file = folder / "_rules.txt"
    if not rules_file.exists():
        rules_file.create_text(repr(rules))
    elif rules_file.read_text() != repr(rules):
        raise OutputError(
            f"{folder.path} was built under other rules; start over in a new folder"
        )


def generate_unique_name(prefix: str) -> str:
    """Return a folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch location under the folder shared by all executors."""
    return Location(spark, get_shared_folder(spark)) / generate_unique_name(prefix)


def resolve_output_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a new scratch folder."""
    if output_dir is None:
        folder = create_scratch_folder(spark, "seatwise")
        log.info("No output folder was named; writing to %s", folder.path)
        return folder
    folder = Location(spark, output_dir)
    if folder.qualified() == Location(spark, input_dir).qualified():
        raise OutputError(
            f"The output folder must not be the input folder: {output_dir}"
        )
    return folder


def list_file_metadata(locations: Sequence[Location]) -> DataFrame:
    """List the path, size and modification time of every file under ``locations``, without reading contents."""
    reader = (
        locations[0].spark.read.format("binaryFile").option("recursiveFileLookup", True)
    )
    files_df = reader.load([location.path for location in locations])
    return files_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def fingerprint_files(locations: Sequence[Location]) -> str:
    """Return a digest of the ``list_file_metadata`` result for ``locations``."""
    files_df = list_file_metadata(locations)
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64(*files_df.columns))
    ).first()
    return f"{count}:{digest}"
