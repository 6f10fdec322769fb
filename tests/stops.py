"""Fault injection for testing that an interrupted job resumes correctly."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from seatwise.sources.folders import CommitLog


@contextmanager
def stopped_at_record(number: int) -> Iterator[None]:
    """Fail the n-th commit log append, leaving its data written but uncommitted, and expect the block to raise."""
    original_append = CommitLog.append
    call_counter = count(1)

    def append_or_fail(commit_log: CommitLog, entry: dict) -> None:
        if next(call_counter) == number:
            raise RuntimeError("stopped by the test")
        original_append(commit_log, entry)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(CommitLog, "append", append_or_fail)
        yield
