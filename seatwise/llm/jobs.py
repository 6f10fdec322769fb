"""Corpus processing jobs that read ``documents``, ``labels`` and ``benchmark`` tables from an input folder."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    map_from_arrays,
    sha2,
    size,
    to_json,
    transform,
    zeroifnull,
)

from seatwise.errors import InputError
from seatwise.llm.decontamination import find_contamination
from seatwise.llm.derivatives import write_derivatives
from seatwise.llm.language import fit_languages, identify_languages
from seatwise.llm.learning import in_fold
from seatwise.llm.mixing import MixSettings, Mixture, fit_domains, fit_mixture
from seatwise.llm.near_duplicates import SimilarityRules, group_near_duplicates
from seatwise.llm.quality import (
    MIN_QUALITY_SCORE,
    QualityModel,
    fit_quality,
    score_quality,
)
from seatwise.llm.repeats import remove_repeats
from seatwise.llm.search import build_index, search
from seatwise.llm.secret_scan import SECRET_PATTERNS, find_secrets
from seatwise.llm.token_files import read_tokens, write_tokens
from seatwise.llm.tokenizing import Vocabulary
from seatwise.llm.warc import read_archives
from seatwise.sources.folders import Location, resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
DOMAIN_COLUMN = "lang"
NEAR_DUPLICATE_SIMILARITY = SimilarityRules(shingle_words=3, min_percent=85)
QUERY_SAMPLE_INTERVAL = 20


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    location = Location(spark, folder) / f"{name}.parquet"
    if not location.exists():
        raise InputError(f"{folder} holds no {name}.parquet")
    return spark.read.parquet(location.path)


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the folder's labels, holding out one of five folds for evaluation."""
    train_labels = read_corpus_table(spark, folder, "labels").filter(~in_fold(0, 5))
    return fit_quality(read_corpus_table(spark, folder), train_labels)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document, flagging whether it meets the quality threshold and whether it is in the holdout fold."""
    scores = score_quality(
        read_corpus_table(spark, input_dir), train_quality_model(spark, input_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    held_out = in_fold(0, 5).alias("held_out")
    return scores.select(
        "doc_id",
        held_out,
        "score",
        predicted,
        "n_passages",
        "top_passage",
        "top_attention",
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count known credential patterns in each document, and list their spans along with any high-entropy spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_corpus_table(spark, input_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_findings(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def fit_corpus_mixture(
    documents: DataFrame,
    domain_column: str = DOMAIN_COLUMN,
    settings: MixSettings = MixSettings(),
) -> Mixture:
    """Fit sampling rates using a domain classifier trained on the corpus's own ``domain_column``."""
    return fit_mixture(documents, fit_domains(documents, domain_column), settings)


def mixing_rates(
    spark: SparkSession,
    input_dir: str,
    *,
    domain_column: str = DOMAIN_COLUMN,
    weights: Mapping | None = None,
) -> DataFrame:
    """Return each document's sampling rate and copy count, with its predicted domain's target and expected tokens.

    Without per-domain ``weights``, domain shares are smoothed towards uniform. The corpus size is preserved.
    """
    mixture = fit_corpus_mixture(
        read_corpus_table(spark, input_dir), domain_column, MixSettings(weights)
    )
    domains = lit(mixture.model.domains)

    def get_domain_total(totals: list[float]) -> Column:
        return F.round(map_from_arrays(domains, lit(totals))[col("domain")])

    return mixture.rates().select(
        "doc_id",
        "n_tokens",
        "domain",
        array_max("posterior").alias("membership"),
        F.round("rate", 6).alias("rate"),
        "n_copies",
        get_domain_total(mixture.targets.tolist()).alias("domain_target"),
        get_domain_total(mixture.expected.tolist()).alias("domain_expected"),
        to_json(map_from_arrays(domains, "posterior")).alias("posterior"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep in each group."""
    return group_near_duplicates(
        read_corpus_table(spark, input_dir), NEAR_DUPLICATE_SIMILARITY
    ).drop("text_hash")


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    contamination = find_contamination(
        read_corpus_table(spark, input_dir),
        read_corpus_table(spark, input_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def archive_derivatives(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metadata and plain-text archives for the WARC files in the input folder, and list the output files."""
    return write_derivatives(
        read_archives(spark, input_dir),
        resolve_output_folder(spark, input_dir, output_dir).path,
    )


def related_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all documents and run a BM25 query with the full text of each one whose id is divisible by 20."""
    documents = read_corpus_table(spark, input_dir)
    index_dir = resolve_output_folder(spark, input_dir, output_dir).path
    build_index(documents, index_dir)
    queries = documents.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search(queries, index_dir)


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the bytes and spans removed from each document by deduplicating passages against earlier documents."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_corpus_table(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def export_tokens(
    documents: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(
        documents,
        output_dir,
        Vocabulary.from_file(
            tokenizer_path, EOS_TOKEN_ID, by_word=True, by_letters=True
        ),
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode all documents into token files and return a per-document summary read back from those files."""
    output_folder = resolve_output_folder(spark, input_dir, output_dir)
    return export_tokens(
        read_corpus_table(spark, input_dir), output_folder.path, tokenizer_dir
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = read_corpus_table(spark, input_dir)
    held_out = in_fold(2, 4)
    return identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("spans").cast("long").alias("n_spans"),
    )
