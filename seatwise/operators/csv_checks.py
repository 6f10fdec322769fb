"""Validation and type casting for external CSV files, represented as a table of numbered lines.

Each line is validated independently against its file's header, so a single large file parallelizes across the
cluster as well as many small ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    floor,
    get,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from seatwise.functions.csv_fields import (
    fits_type,
    matches_fast_path,
    matches_type_format,
    split_fields,
    cast_field,
)
from seatwise.functions.logic import any_of, literal_map
from seatwise.operators.relational import (
    join_skewed_lookup,
    last_row_per_key,
    union_by_name,
)
from seatwise.session import checkpointed
from seatwise.sources.schemas import (
    ACCOUNT_MONTH_KEY,
    BIGINT,
    COMPANIES,
    CSV_LINES,
    DOUBLE,
    FEEDS,
    SOURCE_TABLES,
    Table,
)

LINE_KEY = ["file_name", "line_no"]

# Destinations for lines that are not valid feed rows: invalid records are quarantined, headers and empty lines skipped.
QUARANTINE, SKIPPED = "quarantine", "skipped"

_LINES_PER_SALT = 100_000


def is_header() -> Column:
    return col("line_no") == 1


def is_record() -> Column:
    return (col("line_no") > 1) & (col("line") != "")


def is_empty_line() -> Column:
    return (col("line_no") > 1) & (col("line") == "")


def validate_records(lines: DataFrame) -> DataFrame:
    """Run ``validate_lines`` and drop headers and empty lines."""
    return validate_lines(lines).filter(is_record())


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``fields`` in its feed's schema order, and add a rejection ``reason``.

    A line's ``destination`` is its feed, ``QUARANTINE`` or ``SKIPPED``. ``reason`` is null for a valid record,
    and otherwise the first failed check:

    - ``unknown_feed``: the file name does not match any feed;
    - ``bad_header``: line 1 is missing, or is not a permutation of the feed's column names;
    - ``bad_shape``: malformed quoting, or a field count that differs from the header's;
    - ``missing_key``: an empty ``company_id`` or ``month``, the leading columns of every feed's schema;
    - ``bad_value``: a field that is invalid for its column's type.

    Most lines take a fast path of a single regex match. The rest are checked field by field with array functions,
    because per-column expressions would generate code too large for the JVM to compile.
    """
    line, feed = col("line"), col("feed")
    is_fast_path = any_of(
        (feed == table.name)
        & matches_fast_path(line, table.csv_schema, ACCOUNT_MONTH_KEY)
        for table in SOURCE_TABLES
    )
    parsed = lines.withColumns({"sent": split_fields(line), "is_plain": is_fast_path})
    salt = floor(col("line_no") / _LINES_PER_SALT)
    joined = join_skewed_lookup(
        parsed,
        checkpointed(_find_header_mismatches(lines)),
        ["file_name"],
        salt,
        "left",
    )

    fields = coalesce(
        transform("places", lambda position: try_element_at("sent", position)), "sent"
    )
    types = _feed_schema_literal(
        lambda schema: [field.dataType.simpleString() for field in schema]
    )
    n_keys = _feed_schema_literal(
        lambda schema: sum(name in ACCOUNT_MONTH_KEY for name in schema.names)
    )
    reason = (
        when(
            col("has_bad_header"),
            when(types.isNull(), "unknown_feed").otherwise("bad_header"),
        )
        .when(col("is_plain") & isnull("places"), None)
        .when(~array_size("sent").eqNullSafe(array_size(types)), "bad_shape")
        .when(array_contains(F.slice(fields, 1, n_keys), ""), "missing_key")
        .when(array_contains(zip_with(fields, types, fits_type), False), "bad_value")
    )
    validated = joined.select(
        *CSV_LINES.columns, fields.alias("fields"), reason.alias("reason")
    )
    destination = (
        when(~is_record(), SKIPPED).when(isnull("reason"), feed).otherwise(QUARANTINE)
    )
    return validated.withColumn("destination", destination)


def _find_header_mismatches(lines: DataFrame) -> DataFrame:
    """Find files with an invalid or reordered header. ``places`` holds the column positions of a reordered one.

    Excluding files that match their schema keeps this table small enough to broadcast, so lines need no shuffle.
    """
    actual_names = split("header", ",")
    expected_names = _feed_schema_literal(lambda schema: schema.names)
    is_valid = (
        sort_array(actual_names).eqNullSafe(sort_array(expected_names))
        & expected_names.isNotNull()
    )
    positions = transform(
        expected_names, lambda name: array_position(actual_names, name).cast("int")
    )
    # Unlike max over a string column, distinct uses a hash aggregate, so the lines are reduced without a sort.
    return (
        lines.select(
            "file_name", "feed", when(is_header(), col("line")).alias("header")
        )
        .distinct()
        .groupBy("file_name", "feed")
        .agg(get(collect_list("header"), 0).alias("header"))
        .filter(~(actual_names == expected_names).eqNullSafe(True))
        .select(
            "file_name",
            (~is_valid).alias("has_bad_header"),
            when(is_valid, positions).alias("places"),
        )
    )


def _feed_schema_literal(get_value: Callable[[StructType], Any]) -> Column:
    """Return the literal that ``get_value`` derives from the declared schema of the line's feed."""
    return literal_map(
        {table.name: get_value(table.csv_schema) for table in SOURCE_TABLES}
    )[col("feed")]


def cast_lines(validated: DataFrame) -> DataFrame:
    """Cast valid records to their feed's column types for storage, keeping the raw text of all other lines."""
    destination = col("destination")
    cases_by_field = defaultdict(list)
    for table in SOURCE_TABLES:
        for index, field in enumerate(table.csv_schema):
            cases_by_field[field].append(
                when(destination == table.name, get("fields", index))
            )
    columns = [
        cast_field(coalesce(*cases), field.dataType).alias(field.name)
        for field, cases in cases_by_field.items()
    ]
    raw_line = when(destination.isin(QUARANTINE, SKIPPED), col("line")).alias("line")
    return validated.select(
        *LINE_KEY, "feed", raw_line, "reason", *columns, destination
    )


def get_valid_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Select one feed's valid rows from the output of ``cast_lines``, with their source file and line number."""
    return lines.filter(col("destination") == table.name).select(
        *LINE_KEY, *table.csv_schema.names
    )


def get_rejected_rows(lines: DataFrame) -> DataFrame:
    """Select quarantined records from validated or cast lines, with their raw text and rejection reason."""
    return lines.filter(col("destination") == QUARANTINE).select(
        *CSV_LINES.columns, "reason"
    )


def merge_csv_inputs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build accounts and account-months from valid rows, keeping the last row per key by file name and line number."""
    companies = last_row_per_key(
        get_valid_rows(lines, COMPANIES), ["company_id"], LINE_KEY
    )
    # Structs compare field by field, so leading with LINE_KEY makes max select the record from the last line.
    records = union_by_name(
        get_valid_rows(lines, feed).select(
            *ACCOUNT_MONTH_KEY, struct(*LINE_KEY, *feed.measures).alias(feed.name)
        )
        for feed in FEEDS
    )
    latest_records = records.groupBy(*ACCOUNT_MONTH_KEY).agg(
        *[F.max(feed.name).alias(feed.name) for feed in FEEDS]
    )
    measures = [f"{feed.name}.{name}" for feed in FEEDS for name in feed.measures]
    versions = [col(feed.name).line_no.alias(feed.version) for feed in FEEDS]
    months = latest_records.select(*ACCOUNT_MONTH_KEY, *measures, *versions)
    return companies.select(COMPANIES.columns).fillna({"is_churned": 0}), months


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that holds all values of each column in each file.

    Only lines with valid quoting and the same field count as the header are considered. Fields are pre-aggregated
    by file, field count and position, so headers are joined to the aggregates rather than to every line.
    """
    type_names = ["bigint", "double", "string"]
    field = col("field")
    type_no = when(~matches_type_format(field, DOUBLE), 3).when(
        field.contains(".") | field.try_cast(BIGINT).isNull(), 2
    )
    column_stats = (
        _explode_fields(lines.filter(is_record()), split_fields(col("line")))
        .filter(field != "")
        .groupBy("file_name", "n_fields", "column_no")
        .agg(count("*").alias("n_values"), F.max(type_no.otherwise(1)).alias("type_no"))
    )
    headers = _explode_fields(
        lines.filter(is_header() & (col("line") != "")), split("line", ",")
    )
    return headers.join(
        column_stats, ["file_name", "n_fields", "column_no"], "left"
    ).select(
        "file_name",
        "column_no",
        field.alias("column_name"),
        zeroifnull("n_values").alias("n_values"),
        element_at(lit(type_names), coalesce("type_no", lit(len(type_names)))).alias(
            "inferred_type"
        ),
    )


def _explode_fields(lines: DataFrame, fields: Column) -> DataFrame:
    return (
        lines.select("file_name", fields.alias("fields"))
        .withColumn("n_fields", array_size("fields"))
        .select(
            "file_name", "n_fields", posexplode_outer("fields").alias("place", "field")
        )
        .withColumn("column_no", col("place") + 1)
    )
