"""Tests that repartitioning large delivery tables bounds the rows per task without changing results."""

import pytest
from pyspark.sql import functions as F

from seatwise.catalog import JOBS
from seatwise.operators.deliveries import account_months
from seatwise.sources.schemas import USAGE
from tests.compare import assert_matches, assert_same_rows, max_rows_per_task
from tests.tables import make_delivery, make_df


@pytest.mark.parametrize("accounts", [300, 1500])
def test_account_months_partition_size_is_bounded(small_tasks, accounts):
    usage_df = make_df(
        small_tasks,
        USAGE,
        [make_delivery(str(index), -n) for index in range(accounts) for n in range(3)],
    )
    account_months_df = account_months({USAGE: usage_df})
    assert account_months_df.count() == 3 * accounts
    assert max_rows_per_task(account_months_df) <= 200


def test_skewed_account_is_partially_aggregated_before_repartition(
    spark, small_tasks, capsys
):
    skewed_rows = [
        make_delivery("BUSY", -(n % 2), n, active_users=n if n < 999 else None)
        for n in range(1000)
    ]
    rows = [
        *skewed_rows,
        *[
            make_delivery(company_id, 0, active_users=1)
            for company_id in ("A", "A", "B", None)
        ],
    ]
    account_months_df = account_months({USAGE: make_df(small_tasks, USAGE, rows)})
    account_months_df.explain()
    assert (
        "partial_max_by" in capsys.readouterr().out.partition("REPARTITION_BY_NUM")[2]
    )
    assert_same_rows(
        account_months_df.collect(),
        account_months({USAGE: make_df(spark, USAGE, rows)}).collect(),
    )


@pytest.mark.parametrize(
    "name", ["merge_monthly_facts", "account_features", "stream_billing_totals"]
)
def test_small_partitions_do_not_change_results(
    small_tasks, awkward_dir, awkward, name
):
    assert_matches(JOBS[name](small_tasks, awkward_dir), awkward[name])
