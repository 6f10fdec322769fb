"""Edge-case tests for column expressions."""

import csv
import io
import math
import random
import statistics
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from seatwise.functions.aggregates import score_summary_stats
from seatwise.functions.csv_fields import split_fields
from seatwise.functions.draws import weighted_choice, uniform
from seatwise.functions.logic import argmax_name, argmin_name
from seatwise.functions.months import month_number, month_start, month_offsets
from seatwise.functions.numeric import (
    linear_rescale,
    relative_change,
    round_even,
    safe_ratio,
)
from seatwise.functions.text import (
    account_id,
    date_text,
    decimal_text,
    money_text,
    percent_text,
    repaired_account_id,
)
from seatwise.session import create_literal_df

INPUT_COLUMN = "x"


def apply_column_function(spark, function, values, type_name="double"):
    df = create_literal_df(
        spark, [(value,) for value in values], f"{INPUT_COLUMN} {type_name}"
    )
    return [row[0] for row in df.select(function(col(INPUT_COLUMN))).collect()]


@pytest.mark.parametrize("digits", [1, 2, 3])
def test_round_even_matches_numpy(spark, digits):
    values = np.arange(-3000, 3001) / 10 ** (digits + 1)
    assert (
        apply_column_function(spark, lambda x: round_even(x, digits), values.tolist())
        == np.round(values, digits).tolist()
    )


def test_round_even_does_not_return_negative_zero(spark):
    assert (
        math.copysign(
            1, apply_column_function(spark, lambda x: round_even(x, 2), [-0.001])[0]
        )
        == 1
    )


def test_linear_rescale_handles_both_directions_and_clamps(spark):
    assert apply_column_function(
        spark, lambda x: linear_rescale(x, 72, 4), [0.0, 4.0, 38.0, 72.0, 500.0]
    ) == [1, 1, 0.5, 0, 0]
    assert apply_column_function(
        spark, lambda x: linear_rescale(x, -0.5, 0.5), [-1.0, 0.0, 0.25, 9.0, None]
    ) == [0, 0.5, 0.75, 1, 0]


def test_safe_ratio_returns_zero_unless_denominator_is_positive(spark):
    assert apply_column_function(
        spark, lambda x: safe_ratio(lit(3), x), [2, 0, -2, None], "bigint"
    ) == [1.5, 0, 0, 0]


def test_relative_change_handles_extreme_counts(spark):
    changes = apply_column_function(
        spark,
        lambda x: relative_change(x, lit(2**63 - 1)),
        [0, None, -(2**63)],
        "bigint",
    )
    assert changes == [0, 0, -2]


def test_argmin_and_argmax_return_first_name_on_ties(spark):
    def build_candidates(x):
        return {"one": lit(1.0), "given": x, "five": lit(5.0)}

    assert apply_column_function(
        spark, lambda x: argmin_name(build_candidates(x)), [0.0, 1.0]
    ) == ["given", "one"]
    assert apply_column_function(
        spark, lambda x: argmax_name(build_candidates(x)), [4.0, 5.0]
    ) == ["five", "given"]


def test_month_numbers_round_trip_across_centuries(spark):
    dates = [date(1899, 12, 1), date(1999, 12, 1), date(2000, 1, 1), date(2025, 2, 1)]
    assert (
        apply_column_function(
            spark, lambda x: month_start(month_number(x)), dates, "date"
        )
        == dates
    )


def test_month_offsets_returns_null_for_reversed_range(spark):
    end_dates = [date(2025, 1, 1), date(2024, 11, 1), date(2024, 10, 1), None]
    offsets = apply_column_function(
        spark, lambda x: month_offsets(lit(date(2024, 11, 1)), x), end_dates, "date"
    )
    assert offsets == [[0, 1, 2], [0], None, None]


def test_display_formatting(spark):
    assert apply_column_function(
        spark, money_text, [1250000, 0, -1250, None], "bigint"
    ) == ["Rs.1,250,000", "Rs.0", "Rs.-1,250", None]
    assert apply_column_function(spark, percent_text, [0.57, 12.5, -0.0001, None]) == [
        "57.0%",
        "1250.0%",
        "0.0%",
        None,
    ]
    assert apply_column_function(
        spark, lambda x: decimal_text(x, 1), [0.25, 0.75, 100.0]
    ) == ["0.2", "0.8", "100.0"]
    assert apply_column_function(
        spark, date_text, [date(2024, 3, 1), None], "date"
    ) == ["2024-03-01", None]


def test_account_id_pads_without_truncating(spark):
    assert apply_column_function(spark, account_id, [0, 42, 123456], "bigint") == [
        "CUST_0000",
        "CUST_0042",
        "CUST_123456",
    ]


def test_repaired_account_id_normalizes_or_returns_null(spark):
    expected = {
        " cust-42 ": "CUST_0042",
        "CUST_0042": "CUST_0042",
        "0" * 5 + "9" * 30: "CUST_" + "9" * 30,
        **dict.fromkeys(["", "CUST_", "\t42", "42\n", "4 2", "٤٢", "cuſt_42", "-42"]),
    }
    assert apply_column_function(
        spark, repaired_account_id, expected, "string"
    ) == list(expected.values())


def test_weighted_choices_match_probabilities_and_are_independent_across_purposes(
    spark,
):
    ids_df = spark.range(20_000).select(account_id(col("id")).alias("key"))
    probabilities = {"a": lit(0.5), "b": lit(0.3), "c": lit(0.2)}
    choices = [
        weighted_choice(uniform(ids_df.key, purpose, 42), probabilities)
        for purpose in ("first", "second")
    ]
    expected_rates = {"a": 0.5, "b": 0.3, "c": 0.2}
    for first, second, count in ids_df.groupBy(*choices).count().collect():
        assert count / 20_000 == pytest.approx(
            expected_rates[first] * expected_rates[second], abs=0.012
        )


@pytest.mark.parametrize("n", [2, 4, 7, 250])
def test_score_summary_stats_are_exact(spark, n):
    rng = random.Random(n)
    tenths = [rng.randint(0, 1000) for _ in range(n)]
    scores_df = create_literal_df(
        spark, [(value / 10,) for value in tenths], f"{INPUT_COLUMN} double"
    ).repartition(3)
    quartiles = statistics.quantiles(tenths, method="inclusive")
    stats = [
        statistics.mean(tenths),
        statistics.stdev(tenths),
        min(tenths),
        *quartiles,
        max(tenths),
    ]
    assert list(scores_df.agg(*score_summary_stats(col(INPUT_COLUMN))).first()) == [
        round(stat) / 10 for stat in stats
    ]


def test_stddev_is_null_for_single_score(spark):
    stats = (
        create_literal_df(spark, [(52.5,)], f"{INPUT_COLUMN} double")
        .agg(*score_summary_stats(col(INPUT_COLUMN)))
        .first()
    )
    assert list(stats) == [52.5, None, 52.5, 52.5, 52.5, 52.5, 52.5]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(alphabet='a, "\\é\u2028'), min_size=2, max_size=6),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_round_trips_quoted_csv(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        apply_column_function(
            spark, split_fields, buffer.getvalue().split("\n")[:-1], "string"
        )
        == records
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert (
        apply_column_function(
            spark, split_fields, ['"open', 'in"side', '"a"b', ' "a"', '"a""'], "string"
        )
        == [None] * 5
    )
