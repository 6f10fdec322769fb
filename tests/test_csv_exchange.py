"""Tests for ingesting reseller CSV files and exporting tables as CSV."""

import random

import numpy as np
import pytest

from seatwise.catalog import JOBS
from seatwise.operators.csv_checks import LINE_KEY, validate_records
from seatwise.plans.csv_exchange import (
    QUARANTINE_TABLE,
    export_source_csv,
    health_from_csv,
    load_monthly_csv,
    score_new_accounts,
)
from seatwise.plans.stages import load_companies, load_health
from seatwise.settings import DEFAULTS
from seatwise.sources.inputs import check_schemas
from seatwise.sources.schemas import (
    BIGINT,
    BILLING,
    COMPANIES,
    CSV_LINES,
    DATE,
    DOUBLE,
    FEEDS,
    INT,
    SOURCE_TABLES,
    TEXT,
    USAGE,
)
from seatwise.sources.text_lines import LANDING_FOLDER, read_csv_lines
from tests.awkward import awkward_tables
from tests.brute_force import sigmoid
from tests.compare import (
    ExpectedResults,
    assert_matches,
    assert_same_rows,
    collect_by_key,
)
from tests.tables import (
    make_csv_records,
    make_delivery,
    make_df,
    make_csv_header,
    write_tables,
)


@pytest.fixture(scope="module")
def pooled(awkward, tmp_path_factory):
    """Return expected results for the valid CSV records, deduplicated in Python to keep the last record per key."""

    def get_records_in_file_order(name):
        return sorted(
            awkward.records(name), key=lambda line: (line["file_name"], line["line_no"])
        )

    accounts = {
        line["company_id"]: line
        for line in get_records_in_file_order("load_companies_csv")
    }
    monthly_records = {
        (line["feed"], line["company_id"], line["month"]): line
        for line in get_records_in_file_order("load_monthly_csv")
    }
    tables = {
        COMPANIES: [
            {**line, "is_churned": line["is_churned"] or 0}
            for line in accounts.values()
        ]
    }
    for feed in FEEDS:
        tables[feed] = [
            {**make_delivery("", 0), **line}
            for line in monthly_records.values()
            if line["feed"] == feed.name
        ]
    return ExpectedResults(write_tables(tmp_path_factory.mktemp("pooled"), tables))


def test_rejection_reason_is_first_failed_check(spark):
    # Synthetic test lines, most of them deliberately malformed.
    expected_reasons = {
        "A,2024-02-29,007,-0,1": None,
        '"A","2024-01-15","","",""': None,
        ",2024-01-01,x": "bad_shape",
        'A",2024-01-01,1,1,1': "bad_shape",
        '"",2024-01-01,x,1,1': "missing_key",
        "A,,1,1,1": "missing_key",
        "A,2024-02-30,1,1,1": "bad_value",
        "A,2024-01-01,1,1,2147483648": "bad_value",
        "A,2024-01-01,1 ,1,1": "bad_value",
    }
    lines_df = make_df(
        spark,
        CSV_LINES,
        make_csv_records("f", BILLING, [make_csv_header(BILLING), *expected_reasons]),
    )
    assert {
        row.line: row.reason for row in validate_records(lines_df).collect()
    } == expected_reasons


def test_validation_of_fuzzed_lines_matches_spec(spark, tmp_path):
    rng, lines = random.Random(11), []
    values_by_type = {
        TEXT: ["A", '"b,c"', ""],
        INT: ["0", "2147483647", "-999999999"],
        BIGINT: ["12", "", "9223372036854775807", "-999999999999999999"],
        DOUBLE: ["4", "48.25"],
        DATE: ["2024-01-01", "2024-12-01", "2024-02-29"],
    }
    for table in SOURCE_TABLES:
        for file_index, fields in enumerate(
            [list(table.csv_schema), list(table.csv_schema)[::-1]]
        ):
            texts = []
            for _ in range(1500):
                text = ",".join(
                    rng.choice(values_by_type[field.dataType]) for field in fields
                )
                pos = rng.randrange(len(text))
                texts.append(
                    text[:pos]
                    + rng.choice(['"', *",-. 039e", ""])
                    + text[pos + rng.randint(0, 1) :]
                )
            lines += make_csv_records(
                f"{file_index}/{table.name}",
                table,
                [",".join(field.name for field in fields), *texts],
            )
    input_dir = write_tables(tmp_path, {CSV_LINES: lines})
    expected = ExpectedResults(input_dir)
    for name in ("csv_quarantine", "load_companies_csv", "load_monthly_csv"):
        assert_matches(JOBS[name](spark, input_dir), expected[name])


def test_every_monthly_record_is_stored_once(spark, awkward_dir, awkward, tmp_path):
    load_monthly_csv(spark, awkward_dir, str(tmp_path))
    table_paths = sorted((tmp_path / "monthly_files").iterdir())
    assert [path.stem for path in table_paths] == [
        "billing_monthly",
        "quarantine",
        "support_monthly",
        "usage_monthly",
    ]
    stored_keys = [
        row
        for path in table_paths
        for row in spark.read.parquet(str(path)).select(LINE_KEY).collect()
    ]
    monthly_records = awkward["csv_records"].filter("feed <> 'companies'")
    assert_same_rows(
        stored_keys, monthly_records.select("file_name, line_no").fetchall()
    )


def test_health_from_csv_matches_spec(
    cluster_like, awkward_dir, awkward, pooled, tmp_path
):
    assert_matches(
        health_from_csv(cluster_like, awkward_dir, str(tmp_path)),
        pooled["features_health"],
    )
    assert_matches(
        cluster_like.read.parquet(str(tmp_path / QUARANTINE_TABLE)),
        awkward["csv_quarantine"],
    )


def test_scores_new_accounts_with_saved_model(
    spark, awkward_dir, awkward, pooled, tmp_path
):
    scored = collect_by_key(
        score_new_accounts(spark, awkward_dir, str(tmp_path / "model"))
    )
    terms = {row["term"]: row for row in awkward.records("churn_model_fit")}
    intercept = terms.pop("intercept")["coefficient"]
    assert len(scored) == len(pooled["features_health"])
    for health in pooled.records("features_health"):
        contributions = [
            t["coefficient"] * (health[name] - t["feature_mean"]) / t["feature_std"]
            for name, t in terms.items()
        ]
        assert scored[health["company_id"]].health_score == health["health_score"]
        assert scored[health["company_id"]].churn_probability == np.round(
            sigmoid(intercept + sum(contributions)), 3
        )

    csv_only_dir = write_tables(
        tmp_path / "files", {CSV_LINES: awkward_tables()[CSV_LINES]}
    )
    assert (
        collect_by_key(
            score_new_accounts(spark, csv_only_dir, model_dir=str(tmp_path / "model"))
        )
        == scored
    )


def test_csv_export_preserves_companies_and_health_scores(
    spark, awkward_dir, awkward, tmp_path
):
    export_source_csv(spark, awkward_dir, str(tmp_path))
    check_schemas(spark, str(tmp_path), SOURCE_TABLES)
    assert_matches(load_companies(spark, str(tmp_path)), awkward["companies"])
    assert_matches(
        load_health(spark, str(tmp_path), DEFAULTS), awkward["features_health"]
    )


def test_misnamed_files_are_quarantined_and_counted(spark, tmp_path):
    (tmp_path / LANDING_FOLDER).mkdir()
    for name in ("usage_monthly.csv", "usage_monthly_2.csv", "usage_monthly.CSV.bak"):
        (tmp_path / LANDING_FOLDER / name).write_text(
            f"{make_csv_header(USAGE)}\nA,2025-01-01,1,1,1,1\n"
        )
    reasons = {
        row.file_name: row.reason
        for row in JOBS["csv_quarantine"](spark, str(tmp_path)).collect()
    }
    assert reasons == {
        "usage_monthly_2.csv": "unknown_feed",
        "usage_monthly.CSV.bak": "unknown_feed",
    }
    file_stats = collect_by_key(
        JOBS["stream_csv_ingest"](spark, str(tmp_path)), "file_name"
    )
    assert {name for name, row in file_stats.items() if row.n_rejected} == set(
        reasons
    ) and len(file_stats) == 3


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "one/usage_monthly.csv": (
            USAGE,
            [f"line {line_no}" * (line_no % 4) for line_no in range(1, 3000)],
        ),
        "odd name+100%/deeper/companies.csv": (COMPANIES, ["header", "", "é"]),
    }
    for name, (_, lines) in files.items():
        path = tmp_path / "in put" / LANDING_FOLDER / name
        path.parent.mkdir(parents=True)
        path.write_bytes("\r\n".join(lines).encode())
        (path.parent / "notes.txt").write_text("not a feed")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "1")
    expected = [
        list(line.values())
        for name, (table, lines) in files.items()
        for line in make_csv_records(name, table, lines)
    ]
    assert_same_rows(
        read_csv_lines(small_split_session, str(tmp_path / "in put")).collect(),
        expected,
    )
