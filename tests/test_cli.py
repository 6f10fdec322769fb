"""Tests for the CLI and the settings file."""

from datetime import date
from pathlib import Path

import pytest

from seatwise.catalog import JOBS, get_job_summary
from seatwise.cli import main
from seatwise.settings import Calendar, HealthRules, HealthWeights, ModelRules, Settings
from seatwise.sources.files import read_csv
from seatwise.sources.folders import Location
from tests.tables import month


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_describe_prints_job_options(capsys):
    main(["describe", "expected_churn_loss"])
    stdout = capsys.readouterr().out
    assert "--set horizon=... (default: 6)" in stdout
    assert "--output" not in stdout


def test_readme_includes_every_job_summary():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    for name, job in JOBS.items():
        assert f"| `{name}` | {get_job_summary(job).replace('``', '`')} |" in readme


def test_run_reports_missing_input_without_stack_trace(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds neither companies.parquet"):
        main(["run", "cohort_priors", "--input", str(tmp_path)])


def test_run_prints_result(spark, sample_dir, capsys):
    main(["run", "churn_by_tier_and_size", "--input", sample_dir])
    assert "Enterprise" in capsys.readouterr().out


def test_run_applies_settings_and_options_and_saves_result(spark, sample_dir, tmp_path):
    (tmp_path / "rules.toml").write_text("[calendar]\nfirst_month = 2024-06-01\n")
    save_path = str(tmp_path / "retention.csv")
    options = [
        "--settings",
        str(tmp_path / "rules.toml"),
        "--set",
        "span_months=6",
        "--save",
        save_path,
    ]
    main(["run", "revenue_retention", "--input", sample_dir, *options])
    assert sorted(
        row.month for row in read_csv(Location(spark, save_path)).collect()
    ) == [month(-1), month(0)]


def test_run_accepts_alternative_weights(spark, sample_dir, capsys):
    scenario = "alternatives={usage_only={product=1, support=0, billing=0, trend=0}}"
    main(["run", "health_weight_sensitivity", "--input", sample_dir, "--set", scenario])
    assert "usage_only" in capsys.readouterr().out


@pytest.mark.parametrize("options", [["--set", "colour=3"], ["--output", "anywhere"]])
def test_run_rejects_unsupported_job_options(sample_dir, options):
    with pytest.raises(SystemExit):
        main(["run", "cohort_priors", "--input", sample_dir, *options])


@pytest.mark.parametrize(
    "name", ["incremental_health_refresh", "upsert_companies", "stream_billing_totals"]
)
def test_stateful_job_requires_output_dir(sample_dir, capsys, name):
    with pytest.raises(SystemExit):
        main(["run", name, "--input", sample_dir])
    assert "keeps state" in capsys.readouterr().err


def test_run_does_not_overwrite_existing_path(spark, sample_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "cohort_priors", "--input", sample_dir, "--save", str(tmp_path)])


def test_settings_override_only_specified_keys(tmp_path):
    (tmp_path / "rules.toml").write_text(
        '[health.weights]\ntrend = 0.5\n[model]\nfeatures = ["usage_trend_pct"]\n'
    )
    expected = Settings(
        health=HealthRules(weights=HealthWeights(trend=0.5)),
        model=ModelRules(features=("usage_trend_pct",)),
    )
    assert Settings.from_toml(str(tmp_path / "rules.toml")) == expected


@pytest.mark.parametrize(
    "text",
    [
        "[health]\nrecent_month = 6",
        "[model]\ntest_share = 1.5",
        "[calendar]\nlast_month = 2025-01-31",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "rules.toml").write_text(text)
    with pytest.raises(ValueError):
        Settings.from_toml(str(tmp_path / "rules.toml"))


def test_calendar_month_offsets_cross_year_boundaries():
    months = [Calendar().month(offset) for offset in (-13, -1, 12)]
    assert months == [date(2023, 12, 1), date(2024, 12, 1), date(2026, 1, 1)]
