"""Point-in-time replay of weekly scoring runs, using only the rows loaded before each run."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    max_by,
    min_by,
    next_day,
    struct,
    to_date,
    when,
    xxhash64,
)

from seatwise.operators.deliveries import (
    Feeds,
    delivered,
    latest_versions,
    union_deliveries,
)
from seatwise.operators.features import activity_from_structs, with_features
from seatwise.operators.health import is_at_risk, with_health
from seatwise.operators.relational import union_by_name
from seatwise.settings import HealthRules
from seatwise.sources.schemas import FEEDS, PLAN_HISTORY, Feed

_UNSCORED_MEASURES = (
    "logins",
    "key_action_count",
    "invoice_amount",
    "plan_tier",
    "mrr",
)

# Columns to add at each stage. Row-level and window stages alternate so that generators can share window passes.
_WindowStages = Iterator[dict[str, Column]]


def weekly_scores(companies: DataFrame, feeds: Feeds, rules: HealthRules) -> DataFrame:
    """Score each account at every ``run`` that has new data for it. Scores cannot change between those runs.

    Runs are on Mondays at midnight. ``feeds`` must include the plan history, which provides seat counts.
    Deliveries are first deduplicated per account, month and run, so an account's row count is bounded by the
    calendar. Rows are sorted once and scanned in run order, carrying forward only the months needed for scoring.
    """
    run = col("run")
    feeds_with_run = {
        feed: feeds[feed]
        .drop(*_UNSCORED_MEASURES)
        .withColumn("run", next_day(to_date("loaded_at"), "Monday"))
        for feed in (*FEEDS, PLAN_HISTORY)
    }
    deliveries = union_deliveries(
        {feed: df.dropna(subset="loaded_at") for feed, df in feeds_with_run.items()}
    )
    versions = latest_versions(
        union_by_name([deliveries, companies.select("company_id").dropna()]),
        within=["run"],
    )

    windowed = _with_id_hash(versions)
    stage_generators = [
        _run_marker_stages(),
        _latest_seat_stages(),
        *(_latest_month_stages(feed, rules.recent_months) for feed in FEEDS),
    ]
    for stage in zip_longest(*stage_generators, fillvalue={}):
        windowed = windowed.withColumns(dict(ChainMap(*stage)))
    activity = [
        activity_from_structs(feed, [*map(col, _places(feed, rules.recent_months))])
        for feed in FEEDS
    ]
    snapshots = windowed.filter(col("is_account") & ~run.eqNullSafe(col("next_run")))
    scores = with_health(
        with_features(snapshots.withColumns(dict(ChainMap(*activity)))), rules
    )
    return scores.select("company_id", "run", "health_score", "health_segment")


def find_alert_periods(scores: DataFrame) -> DataFrame:
    """Group consecutive At-Risk runs into alert periods, with raised and cleared dates and first and lowest scores."""
    window = _account_window().orderBy("run")
    annotated = _with_id_hash(scores).withColumns(
        {
            "calm_runs": count_if(~is_at_risk()).over(window),
            "next_run": lead("run").over(window),
        }
    )
    periods = annotated.filter(is_at_risk()).groupBy(
        "id_hash", "company_id", "calm_runs"
    )
    return periods.agg(
        F.min("run").alias("raised_on"),
        max_by("next_run", "run").alias("cleared_on"),
        min_by("health_score", "run").alias("first_score"),
        F.min("health_score").alias("lowest_score"),
    ).drop("id_hash", "calm_runs")


def _run_marker_stages() -> _WindowStages:
    """Yield stages that add ``next_run`` and ``is_account``.

    Known accounts have a placeholder row with a null ``run``, which sorts before their deliveries.
    """
    yield {}
    yield {
        "next_run": lead("run").over(_ordered_window()),
        "is_account": bool_or(isnull("run")).over(_preceding_rows_window()),
    }


def _latest_month_stages(feed: Feed, n_months: int) -> _WindowStages:
    """Yield stages that track the latest version of a feed's ``n_months`` most recent months as of each row.

    Each recency rank holds the running maximum of its candidate versions. When two months differ, the older one
    becomes a candidate for the next rank. For two versions of the same month, the older one is discarded.
    """
    version_col = f"{feed.topic}_version"
    prev_max_col = f"{feed.topic}_holder"
    measures = [name for name in feed.measures if name not in _UNSCORED_MEASURES]
    same_month = equal_null(f"{version_col}.month", f"{prev_max_col}.month")
    next_candidate = when(
        isnotnull(version_col) & isnotnull(prev_max_col) & ~same_month,
        least(version_col, prev_max_col),
    )
    yield {version_col: when(delivered(feed), struct("month", "run", *measures))}
    for recent_month_col in _places(feed, n_months):
        yield {prev_max_col: F.max(version_col).over(_preceding_rows_window())}
        yield {
            recent_month_col: greatest(version_col, prev_max_col),
            version_col: next_candidate,
        }


def _latest_seat_stages() -> _WindowStages:
    """Yield stages that take ``seats_licensed`` from the latest month with a non-null value as of each run.

    A running maximum handles most versions. Versions later retracted by a tombstone (a null seat count for the
    same month) are tracked in a separate list.
    """
    run = col("run")
    has_seats = isnotnull("seats_licensed")
    never_retracted = isnull("plan.withdrawn_on")
    cumulative_window = _ordered_window().rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = _ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    yield {"blank": when(delivered(PLAN_HISTORY) & ~has_seats, struct("month", run))}
    yield {"blanks": collect_list("blank").over(unbounded_window)}
    later_tombstones = F.filter(
        "blanks", lambda x: x["month"].eqNullSafe(col("month")) & (x["run"] > run)
    )
    withdrawn_on = array_min(later_tombstones)["run"].alias("withdrawn_on")
    yield {
        "plan": when(has_seats, struct("month", run, "seats_licensed", withdrawn_on))
    }
    yield {
        "lasting": F.max(when(never_retracted, col("plan"))).over(cumulative_window),
        "passing": collect_list(when(~never_retracted, col("plan"))).over(
            unbounded_window
        ),
    }
    effective_plans = F.filter(
        "passing", lambda plan: (plan["run"] <= run) & (run < plan["withdrawn_on"])
    )
    yield {
        "seats_licensed": greatest("lasting", array_max(effective_plans))[
            "seats_licensed"
        ]
    }


def _places(feed: Feed, n_months: int) -> list[str]:
    return [f"{feed.topic}_{rank}" for rank in range(1, n_months + 1)]


def _with_id_hash(df: DataFrame) -> DataFrame:
    """Add ``id_hash`` as a leading sort key, since account IDs share a prefix and are slow to compare."""
    return df.withColumn("id_hash", xxhash64("company_id"))


def _account_window() -> WindowSpec:
    return Window.partitionBy("id_hash", "company_id")


def _ordered_window() -> WindowSpec:
    return _account_window().orderBy("run", "month")


def _preceding_rows_window() -> WindowSpec:
    return _ordered_window().rowsBetween(Window.unboundedPreceding, -1)
