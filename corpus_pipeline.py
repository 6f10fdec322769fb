"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input folder with the ``documents``,
``labels`` and ``benchmark`` tables. All but the last return rows of ``docs`` with their columns unchanged. See
the underlying operators for how each stage handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.llm.decontamination import drop_contaminated
from seatwise.llm.jobs import (
    fit_corpus_mixture,
    export_tokens,
    train_quality_model,
    read_corpus_table,
)
from seatwise.llm.near_duplicates import drop_near_duplicates
from seatwise.llm.quality import drop_low_quality
from seatwise.llm.runtime import materialize_at
from seatwise.sources.folders import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the input folder's labels."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large domains and upsample small ones, preserving the total token count."""
    return fit_corpus_mixture(docs).resample(docs)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files to ``output_dir`` or a new shared folder, and return each document's location in them."""
    return export_tokens(docs, resolve_output_folder(spark, sf_dir, output_dir).path)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_domains),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read.

    ``output_dir`` must be new. It receives one table per stage, plus the token files under ``token_files``.
    """
    folder = resolve_output_folder(spark, sf_dir, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        options = (
            {"output_dir": (folder / "token_files").path}
            if stage is write_token_files
            else {}
        )
        docs = materialize_at(stage(spark, docs, sf_dir, **options), folder / name)
    return docs
