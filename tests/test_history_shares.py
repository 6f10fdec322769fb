"""Tests that monthly history reports score accounts in partitions of bounded size."""

import re

import pytest

from seatwise.catalog import JOBS
from seatwise.operators import history
from tests.compare import assert_matches

REPORTS = [
    "forward_churn_by_segment",
    "segment_forecast",
    "segment_transitions",
    "churn_lead_up",
]


@pytest.mark.parametrize("name", REPORTS)
def test_history_sort_partitions_are_sized_by_row_count(
    small_tasks, awkward_dir, awkward, monkeypatch, capsys, name
):
    original_health_history = history.health_history

    def health_history_with_explain(*args):
        scores_df = original_health_history(*args)
        scores_df.explain()
        return scores_df

    monkeypatch.setattr(history, "health_history", health_history_with_explain)
    assert_matches(JOBS[name](small_tasks, awkward_dir), awkward[name])
    last_shuffle = re.search(r"- Exchange .*", capsys.readouterr().out)[0]
    assert "REPARTITION_BY_NUM" in last_shuffle
