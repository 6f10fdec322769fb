"""Tests that the weekly replay processes each account's deliveries in a single pass, regardless of arrival order."""

import random
import re

import pytest

from seatwise.plans.history import weekly_alert_replay
from seatwise.sources.schemas import COMPANIES, FEEDS, PLAN_HISTORY
from tests.compare import ExpectedResults, assert_matches
from tests.tables import account, make_delivery, write_tables


@pytest.fixture(scope="module")
def restated_dir(tmp_path_factory):
    """Write late, out-of-order and restated monthly records with frequent nulls. One ID has no matching account."""
    rng = random.Random(1)
    company_ids = [f"CUST_{number:04d}" for number in range(40)]

    def generate_deliveries(feed):
        for company_id in company_ids:
            for days_after in rng.sample(range(200), rng.choice([0, 2, 20])):
                values = {
                    name: rng.choice([None, 0, 1, 4, 9, 40])
                    for name in feed.measures
                    if name != "plan_tier"
                }
                yield make_delivery(company_id, -rng.randrange(6), days_after, **values)

    feeds = {feed: generate_deliveries(feed) for feed in (*FEEDS, PLAN_HISTORY)}
    return write_tables(
        tmp_path_factory.mktemp("restated"),
        {COMPANIES: map(account, company_ids[1:]), **feeds},
    )


@pytest.mark.parametrize("session", ["spark", "small_tasks"])
def test_replay_handles_late_corrected_and_retracted_months(
    request, restated_dir, session
):
    expected = ExpectedResults(restated_dir)["weekly_alert_replay"]
    assert len(expected) > 20
    assert_matches(
        weekly_alert_replay(request.getfixturevalue(session), restated_dir), expected
    )


def test_replay_does_not_explode_account_history_per_run(spark, restated_dir, capsys):
    weekly_alert_replay(spark, restated_dir).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan
    assert len(re.findall(r"- Sort \[", plan)) <= 2
