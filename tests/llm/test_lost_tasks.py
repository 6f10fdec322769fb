"""Tests that job results are unchanged when tasks fail after producing their output, including files, and are retried."""

from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, format_string

from seatwise.llm import jobs
from seatwise.llm.derivatives import write_derivatives
from seatwise.llm.warc import read_archives
from seatwise.session import build_session
from seatwise.sources.folders import create_scratch_folder


def derived_records(spark, input_dir):
    # Build synthetic WARC records, using each document's text as the page content.
    header = format_string(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>", "doc_id"
    )
    docs_df = jobs.read_corpus_table(spark, input_dir)
    output_dir = create_scratch_folder(spark, "derived").path
    write_derivatives(
        docs_df.select(
            header.alias("header"), col("text").cast("binary").alias("block")
        ),
        output_dir,
    )
    return read_archives(spark, output_dir)


def with_and_without_losses(job, input_dir: str, losses: Path):
    """Return the job's sorted rows from a baseline run and from a run with injected task failures.

    Must run in a separate process because the shared session does not retry tasks.
    """
    spark = build_session(
        "local[4,2]",
        {"spark.sql.shuffle.partitions": "2", "spark.ui.showConsoleProgress": "false"},
    )
    spark.sparkContext.setLogLevel("OFF")
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def map_in_arrow_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if not (task_context := TaskContext.get()).attemptNumber():
                (losses / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("lost by the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    baseline = sorted(map(tuple, job(spark, input_dir).collect()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "mapInArrow", map_in_arrow_with_failures)
        return baseline, sorted(map(tuple, job(spark, input_dir).collect()))


@pytest.fixture(scope="module")
def other_process():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield pool


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_export,
        jobs.related_documents,
        jobs.repeated_passages,
        derived_records,
    ],
)
def test_task_retries_are_idempotent(other_process, sample_dir, tmp_path, job):
    baseline, retried = other_process.submit(
        with_and_without_losses, job, sample_dir, tmp_path
    ).result()
    assert any(tmp_path.iterdir())
    assert baseline and retried == baseline
