"""Input data quality checks: rule violations, unmatched IDs, missing months and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnull,
    least,
    length,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from seatwise.functions.aggregates import total
from seatwise.functions.logic import any_of
from seatwise.functions.months import month_number, month_start
from seatwise.functions.text import repaired_account_id
from seatwise.operators.accounts import has_churned
from seatwise.operators.deliveries import Feeds, delivered, union_deliveries
from seatwise.operators.lifecycle import with_lifetime
from seatwise.operators.relational import (
    explode_cases,
    alias_columns,
    merge_summaries,
    union_by_name,
)
from seatwise.settings import Calendar, LifecycleRules
from seatwise.sources.schemas import (
    ACCOUNT_MONTH_KEY,
    COMPANIES,
    SUPPORT,
    TEXT,
    USAGE,
    Feed,
    Table,
)


def run_quality_checks(
    companies: DataFrame, feeds: Feeds, rules: LifecycleRules
) -> DataFrame:
    """Return the row count (``n_rows``) and violation count (``n_bad``) for each table and rule.

    Duplicates and superseded versions are included. Comparisons with null do not count as violations.
    """
    counts = merge_summaries(
        _count_account_violations(companies, rules),
        _count_feed_violations(companies, feeds),
        _count_seat_violations(companies, feeds[USAGE]),
    )
    results = []
    for name in counts.columns:
        table, rule = name.split(":")
        if rule != "rows":
            labels = {"table_name": lit(table), "rule_name": lit(rule)}
            results.append(
                struct(
                    *alias_columns(
                        {**labels, "n_rows": col(f"{table}:rows"), "n_bad": col(name)}
                    )
                )
            )
    return counts.select(inline(array(*results)))


def _alias_rule_counts(table: Table, **counts: Column) -> list[Column]:
    """Alias each count as ``table:rule`` so counts from all tables can be merged into one row."""
    return [count.alias(f"{table.name}:{rule}") for rule, count in counts.items()]


def _count_account_violations(companies: DataFrame, rules: LifecycleRules) -> DataFrame:
    churn_month = col("churn_month")
    return companies.agg(
        *_alias_rule_counts(
            COMPANIES,
            rows=F.count("*"),
            no_seats=count_if(zeroifnull("seats_licensed") < 1),
            null_mrr=count_if(isnull("mrr")),
            label_mismatch=count_if(has_churned() != churn_month.isNotNull()),
            early_churn=count_if(
                churn_month < add_months("signup_date", rules.minimum_tenure_months)
            ),
        )
    )


def _count_feed_violations(companies: DataFrame, feeds: Feeds) -> DataFrame:
    """Count violations per feed, pre-aggregating by account-month to avoid skew in the join with accounts."""
    month = col("month")
    outside_lifetime = (month < col("signup_date")) | (
        has_churned() & (month > col("churn_month"))
    )
    monthly_aggs, total_aggs = [], []
    for feed in feeds:
        row_rules = {
            "rows": lit(True),
            "null_measure": any_of(map(isnull, feed.measures)),
            "negative_measure": least(*feed.measures) < 0,
        }
        if feed is SUPPORT:
            row_rules["breaches_above_tickets"] = col("tickets_breached_sla") > col(
                "tickets_raised"
            )
        monthly_aggs += _alias_rule_counts(
            feed,
            **{
                rule: count_if(delivered(feed) & condition)
                for rule, condition in row_rules.items()
            },
        )
        row_count_col = f"{feed.name}:rows"
        total_aggs += _alias_rule_counts(
            feed,
            **{rule: total(f"{feed.name}:{rule}") for rule in row_rules},
            extra_rows=total(row_count_col) - count_if(col(row_count_col) > 0),
            unknown_account=total(row_count_col, isnull("is_known")),
            outside_lifetime=total(row_count_col, outside_lifetime),
        )
    monthly_counts = (
        union_deliveries(feeds).groupBy(*ACCOUNT_MONTH_KEY).agg(*monthly_aggs)
    )
    return monthly_counts.join(
        companies.withColumn("is_known", lit(True)), "company_id", "left"
    ).agg(*total_aggs)


def _count_seat_violations(companies: DataFrame, usage: DataFrame) -> DataFrame:
    """Count usage rows with more active users than licensed seats.

    Rows are pre-aggregated by account and user count, so repeated deliveries do not skew the join.
    """
    user_counts = (
        usage.groupBy("company_id", "active_users")
        .count()
        .join(companies, "company_id")
    )
    violations = user_counts.filter(col("active_users") > col("seats_licensed"))
    return violations.agg(*_alias_rule_counts(USAGE, users_above_seats=total("count")))


def find_unmatched_ids(companies: DataFrame, feeds: Feeds) -> DataFrame:
    """Return each feed's unmatched account IDs, their normalized form and whether that form matches an account."""
    accounts = companies.select("company_id")
    unmatched = (
        union_by_name(
            df.select("company_id", lit(1).alias(feed.name))
            for feed, df in feeds.items()
        )
        .groupBy("company_id")
        .agg(*[F.count(feed.name).alias(feed.name) for feed in feeds])
        .join(accounts, "company_id", "left_anti")
        .withColumnRenamed("company_id", "raw_id")
        .withColumn("repaired_id", repaired_account_id(col("raw_id")))
    )
    # Unparseable IDs fall back to the raw ID, which cannot match, to avoid skew on a null join key.
    join_key = coalesce("repaired_id", "raw_id")
    status = when(isnull("repaired_id"), "unreadable").when(
        isnull("company_id"), "unknown"
    )
    return (
        unmatched.join(accounts, join_key == col("company_id"), "left")
        .withColumn("status", status.otherwise("repaired"))
        .select(
            "*",
            explode_cases(
                "table_name", {feed.name: {"n_rows": col(feed.name)} for feed in feeds}
            ),
        )
        .filter(col("n_rows") > 0)
        .select("table_name", "raw_id", "n_rows", "repaired_id", "status")
    )


def find_month_gaps(
    companies: DataFrame, feeds: Feeds, calendar: Calendar
) -> DataFrame:
    """Find ranges of consecutive months missing from each feed within each account's lifetime.

    Delivered months are encoded as a bitmap with 64 months per word, so partial aggregation reduces
    an account's rows to one or two words per task before the shuffle.
    """

    def word_index(month_index: Column) -> Column:
        return shiftright(month_index, 6)

    def bit_mask(month_index: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), month_index.bitwiseAND(63)
        )

    def find_missing_months(feed: Feed) -> Column:
        lifetime = sequence(
            month_number(col("signup_date")), month_number(col("final_month"))
        )
        return F.filter(
            lifetime,
            lambda n: zeroifnull(col("words")[word_index(n)][feed.name]).bitwiseAND(
                bit_mask(n)
            )
            == 0,
        )

    month = month_number(col("month"))
    word = word_index(month).alias("word")
    mask = bit_mask(month)
    bitmaps = (
        union_by_name(
            df.select("company_id", word, mask.alias(feed.name))
            for feed, df in feeds.items()
        )
        .groupBy("company_id", "word")
        .agg(
            struct(*[bit_or(feed.name).alias(feed.name) for feed in feeds]).alias(
                "bits"
            )
        )
        .groupBy("company_id")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
    )
    missing_by_feed = {
        feed.name: {"missing": find_missing_months(feed)} for feed in feeds
    }
    gap_starts = array_except("missing", transform("missing", lambda n: n + 1))
    gap_ends = array_except("missing", transform("missing", lambda n: n - 1))
    first, last = col("first"), col("last")
    return (
        with_lifetime(companies, calendar)
        .join(bitmaps, "company_id", "left")
        .select("company_id", explode_cases("table_name", missing_by_feed))
        .select(
            "table_name",
            "company_id",
            inline(arrays_zip(gap_starts, gap_ends)).alias("first", "last"),
        )
        .select(
            "table_name",
            "company_id",
            month_start(first).alias("gap_start"),
            month_start(last).alias("gap_end"),
            (last - first + 1).alias("n_months"),
        )
    )


def summarize_late_arrivals(df: DataFrame, grace_days: int) -> DataFrame:
    """Count a feed's late and restated accounts per month.

    An account is late if its first delivery was not loaded within ``grace_days`` of month end.
    """

    def days_after_month_end(loaded_at: Column) -> Column:
        return datediff(to_date(loaded_at), add_months("month", 1))

    versions = (
        df.select(*ACCOUNT_MONTH_KEY, "loaded_at")
        .distinct()
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(
            F.count("*").alias("n"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    return versions.groupBy("month").agg(
        F.count("*").alias("n_accounts"),
        count_if(days_after_month_end(col("first")) >= grace_days).alias("n_late"),
        count_if(col("n") > 1).alias("n_restated"),
        F.max("n").alias("max_versions"),
        days_after_month_end(F.max("last")).alias("max_lag_days"),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus total characters for string columns."""
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            count_if(isnull(field.name)).alias("n_null"),
            count_distinct(field.name).alias("n_distinct"),
            (
                zeroifnull(F.sum(length(field.name)))
                if field.dataType == TEXT
                else lit(None)
            ).alias("n_chars"),
        )
        for field in table.schema
    ]
    return table.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
