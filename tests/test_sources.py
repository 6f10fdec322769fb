"""Tests for file I/O, schema validation, output folders and keyed tables."""

import os
import random
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, year

from seatwise.errors import InputError, OutputError
from seatwise.plans.stages import load_months
from seatwise.session import get_shared_folder, create_literal_df
from seatwise.sources.files import read_csv, create_overwrite_writer, write_csv
from seatwise.sources.folders import CommitLog, Location, resolve_output_folder
from seatwise.sources.inputs import check_schemas, read_table, stream_table
from seatwise.sources.keyed_table import KeyedTable
from seatwise.sources.schemas import (
    BILLING,
    COMPANIES,
    DOUBLE,
    PLAN_PRICES,
    SUPPORT,
    TEXT,
    USAGE,
    Table,
)
from seatwise.streaming.running_totals import stream_billing_totals
from tests.compare import assert_same_rows
from tests.tables import make_delivery, make_df, make_csv_header, write_tables

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize(
    "name",
    ["table", "table/notes.txt", "table/drafts/part-0.csv", "table/id=1/notes.txt"],
)
def test_overwrite_refuses_to_delete_unmanaged_files(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / name).write_text("by hand")
    df = create_literal_df(spark, [(1, 2)], "id long, seats long")
    location = Location(spark, str(tmp_path / "table"))
    with pytest.raises(OutputError, match="no job wrote"):
        write_csv(df, location)
    with pytest.raises(OutputError, match="no job wrote"):
        create_overwrite_writer(df, location, "id").parquet(location.path)
    assert (tmp_path / name).read_text() == "by hand"


def test_overwrite_replaces_all_partitions(spark, tmp_path):
    location = Location(spark, str(tmp_path / "table"))
    for version in (1, 2):
        create_overwrite_writer(
            create_literal_df(spark, [(version, 5)], "id long, seats long"),
            location,
            "id",
        ).parquet(location.path)
    assert [row.id for row in spark.read.parquet(location.path).collect()] == [2]


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "🌿",
        "NA",
        "null",
        "\\N",
    ]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(3000)),
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = create_literal_df(spark, rows, "first string, n int, last string")
    written_df = write_csv(df, Location(spark, str(tmp_path / "t")))
    assert [tuple(row) for row in written_df.orderBy("n").collect()] == rows


def test_csv_round_trip_preserves_numbers_and_dates(spark, tmp_path):
    rows = [
        (0.1 + 0.2, -(2**63), date(1, 1, 1)),
        (1e-320, 2**63 - 1, date(9999, 12, 1)),
        (None, None, None),
    ]
    written_df = write_csv(
        create_literal_df(spark, rows, "x double, n bigint, day date"),
        Location(spark, str(tmp_path / "t")),
    )
    assert_same_rows(written_df.collect(), rows, 0)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,seats,score\nA,1,52.5\nB,,60\n")
    df = read_csv(Location(spark, str(tmp_path / "t.csv")))
    assert df.dtypes == [("id", "string"), ("seats", "int"), ("score", "double")]
    assert [tuple(row) for row in df.collect()] == [("A", 1, 52.5), ("B", None, 60.0)]


@pytest.mark.parametrize(
    "text", ["price_per_seat,plan_tier\n1,2\n", "plan_tier,price_per_seat\nPro,many\n"]
)
def test_csv_input_with_invalid_header_or_value_fails(spark, tmp_path, text):
    (tmp_path / "plan_prices.csv").write_text(text)
    with pytest.raises(SPARK_EXCEPTIONS):
        read_table(spark, str(tmp_path), PLAN_PRICES).collect()


def test_most_recently_modified_csv_takes_precedence(spark, tmp_path):
    folder = tmp_path / "billing_monthly.csv"
    folder.mkdir()
    for name, amount, mtime in [("a.csv", 200, 2_000_000), ("b.csv", 100, 1_000_000)]:
        (folder / name).write_bytes(
            f"{make_csv_header(BILLING)}\r\nA,2025-01-01,{amount},3,\r\n".encode()
        )
        os.utime(folder / name, (mtime, mtime))
    months_df = load_months(spark, str(tmp_path), BILLING)
    assert [tuple(row) for row in months_df.select(BILLING.measures).collect()] == [
        (200, 3, None)
    ]


def test_schema_check_reports_all_errors(spark, tmp_path):
    invalid_table = Table("companies", {**COMPANIES.types, "mrr": DOUBLE})
    write_tables(
        tmp_path,
        {invalid_table: [], Table("plan_prices", {"plan_tier": TEXT}): [], USAGE: []},
    )
    (tmp_path / "billing_monthly.csv").write_text("company_id,month\n")
    check_schemas(spark, str(tmp_path), [USAGE])
    with pytest.raises(
        InputError,
        match="mrr is double.*price_per_seat is missing.*billing_monthly has the header",
    ):
        check_schemas(spark, str(tmp_path), [COMPANIES, PLAN_PRICES, BILLING])
    with pytest.raises(InputError, match="neither support_monthly.parquet nor"):
        check_schemas(spark, str(tmp_path), [SUPPORT])


def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    write_tables(
        tmp_path,
        {
            Table(
                USAGE.name, {field.name: field.dataType for field in USAGE.csv_schema}
            ): []
        },
    )
    for reader in (read_table, stream_table):
        with pytest.raises(InputError, match="lacks loaded_at"):
            reader(spark, str(tmp_path), USAGE)


def test_accepts_narrower_numeric_types_and_timezone_aware_timestamps(spark, tmp_path):
    df = make_df(spark, BILLING, [make_delivery("A", 0, invoice_amount=7)])
    casts = {
        "invoice_amount": df.invoice_amount.cast("int"),
        "loaded_at": df.loaded_at.cast("timestamp"),
    }
    df.withColumns(casts).write.parquet(str(tmp_path / "billing_monthly.parquet"))
    check_schemas(spark, str(tmp_path), [BILLING])
    assert read_table(spark, str(tmp_path), BILLING).collect() == df.collect()


def test_reads_feed_partitioned_by_month(spark, tmp_path):
    df = make_df(
        spark,
        BILLING,
        [
            make_delivery("A", 0, invoice_amount=7),
            make_delivery("A", -1, invoice_amount=5),
        ],
    )
    df.write.partitionBy("month").parquet(str(tmp_path / "billing_monthly.parquet"))
    assert_same_rows(
        read_table(spark, str(tmp_path), BILLING).select(BILLING.columns).collect(),
        df.collect(),
    )
    totals_df = stream_billing_totals(spark, str(tmp_path)).select(
        "month", "invoiced_amount"
    )
    assert_same_rows(
        totals_df.collect(), df.select("month", "invoice_amount").collect()
    )


def test_output_folder_must_differ_from_input_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="must not be the input folder"):
        resolve_output_folder(spark, str(tmp_path), f"file:{tmp_path}/sub/../")


def test_default_output_is_unique_subfolder_of_shared_folder(spark):
    first_path, second_path = (
        resolve_output_folder(spark, "anywhere", None).path for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_commit_log_entries_are_visible_to_existing_and_new_readers(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    reader = CommitLog(folder)
    writer = CommitLog(folder)
    assert reader.latest() == {}
    writer.append({"n": 1})
    writer.append({"n": "two é"})
    assert reader.latest() == CommitLog(folder).latest() == {"n": "two é"}
    assert reader.latest(back=1) == {"n": 1}


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path / "note"))
    location.create_text("first")
    with pytest.raises(FileExistsError):
        location.create_text("second")
    assert location.read_text() == "first"


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_keyed_table_matches_dict_semantics(request, tmp_path, session):
    spark, rng, expected = request.getfixturevalue(session), random.Random(5), {}
    table = KeyedTable(
        Location(spark, str(tmp_path)), ["part", "key"], sort_by=["part"], max_layers=3
    )
    for step in range(6):
        updates = {
            (rng.randint(0, 2), rng.randint(0, 5)): rng.choice([step, None])
            for _ in range(step * 2)
        }
        previous, expected = expected, expected | updates
        table.upsert(
            create_literal_df(
                spark,
                [(*key, value) for key, value in updates.items()],
                "part int, key int, v int",
            )
        )
        assert_same_rows(
            table.read().collect(), [(*key, value) for key, value in expected.items()]
        )
    lookup_keys_df = create_literal_df(spark, [(1,), (1,), (9,)], "part int")
    assert_same_rows(
        table.lookup(lookup_keys_df).collect(),
        [(*key, v) for key, v in expected.items() if key[0] == 1],
    )
    assert_same_rows(
        table.read(back=1).collect(), [(*key, value) for key, value in previous.items()]
    )


def test_failed_upsert_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(Location(spark, str(tmp_path)), ["id"])
    table.replace(spark.range(3), step=1)
    with pytest.raises(SPARK_EXCEPTIONS):
        table.upsert(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), step=2
        )
    reopened = KeyedTable(Location(spark, str(tmp_path)), ["id"])
    assert (reopened.read().count(), reopened.notes) == (3, {"step": 1})


def test_staged_upsert_commits_only_on_successful_exit(spark, tmp_path):
    table = KeyedTable(Location(spark, str(tmp_path)), ["id"])
    table.replace(spark.range(3))
    with pytest.raises(InterruptedError), table.upserting(spark.range(9)):
        raise InterruptedError
    with table.upserting(spark.range(2, 4)) as staged_df:
        assert (staged_df.count(), table.read().count()) == (2, 3)
    assert table.read().count() == 4


def test_small_lookup_pushes_down_filter_for_extreme_dates(spark, tmp_path, capsys):
    months_df = create_literal_df(
        spark,
        [(date(1, 1, 1),), (date(2024, 1, 1),), (date(9999, 12, 1),)],
        "month date",
    )
    table = KeyedTable(Location(spark, str(tmp_path)), ["month"], sort_by=["month"])
    table.replace(months_df)
    matched_df = table.lookup(months_df.filter(year("month") != 2024))
    matched_df.explain("formatted")
    assert "In(month, [0001-01-01,9999-12-01])" in capsys.readouterr().out
    assert matched_df.count() == 2


def test_small_upserts_do_not_rewrite_base_layer(spark, tmp_path):
    table = KeyedTable(Location(spark, str(tmp_path)), ["id"], max_layers=3)
    table.replace(spark.range(100_000).withColumn("step", lit(0)))
    (base_layer,) = tmp_path.glob("rows-*")
    for step in range(1, 5):
        table.upsert(spark.range(step, 5, 1, 1).withColumn("step", lit(step)))
    assert dict(table.read().filter("step > 0").collect()) == {1: 1, 2: 2, 3: 3, 4: 4}

    files_in_use = " ".join(table.read().inputFiles() + table.read(back=1).inputFiles())
    assert base_layer.name in files_in_use
    unused_layers = {
        str(folder)
        for folder in tmp_path.glob("rows-*")
        if folder.name not in files_in_use
    }
    assert {folder.path for folder in table.superseded()} == unused_layers != set()
