"""A small account dataset covering every kind of data quality issue expected in the inputs.

All names, reasons and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from functools import cache

from seatwise.sources.schemas import (
    BILLING,
    CANCELLATIONS,
    COMPANIES,
    COMPANY_UPDATES,
    CSV_LINES,
    FEEDS,
    PLAN_HISTORY,
    PLAN_PRICES,
    SUPPORT,
    USAGE,
    Feed,
    Table,
)
from tests.tables import Record, make_csv_records, make_delivery, make_csv_header, month

SKEWED_ACCOUNT_ID = "CUST_0001"

COMPANY_NAMES = [
    "Plain Works",
    "Comma, Ltd.",
    '"Quoted" Mills',
    "Back\\slash\\",
    "Two\nLines",
    "Windows\r\nLines",
    "  padded  ",
    "उद्योग 商会 🌿",
    "NA",
    "",
    None,
]
UNMATCHED_IDS = [
    "cust_0002",
    " CUST_0003 ",
    "4",
    "cust-000005",
    "00123456",
    "CUST_99999",
    "CUST_",
    "٤٢",
    "7\n",
    "0",
    "",
]


@cache
def awkward_tables() -> dict[Table, list[Record]]:
    rng = random.Random(7)
    health_by_id = {
        f"CUST_{number:04d}": rng.random()
        for number in [*range(1, 158), 9999, 10000, 123456]
    }
    companies = [
        _generate_company(rng, company_id, health)
        for company_id, health in health_by_id.items()
    ]
    tables = {
        COMPANIES: companies,
        **{
            feed: _generate_deliveries(rng, feed, companies, health_by_id)
            for feed in FEEDS
        },
        COMPANY_UPDATES: _generate_edits(rng, companies),
        CANCELLATIONS: _generate_notices(rng, list(health_by_id)),
        CSV_LINES: _generate_csv_lines(rng),
        PLAN_PRICES: [
            {"plan_tier": tier, "price_per_seat": price}
            for tier, price in [("Basic", 300), ("Pro", 600), ("Enterprise", 1200)]
        ],
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables | {
        PLAN_HISTORY: _generate_deliveries(rng, PLAN_HISTORY, companies, health_by_id)
    }


def _generate_company(rng: random.Random, company_id: str, health: float) -> Record:
    signup_offset = (
        rng.choice([-90, -30, 0, 1]) if rng.random() < 0.1 else rng.randint(-23, -3)
    )
    is_churned = rng.random() > 0.35 + 0.7 * health
    has_churn_month = rng.random() < (0.9 if is_churned else 0.1)
    seats = (
        rng.choice([None, 0, -5])
        if rng.random() < 0.08
        else rng.choice([10, 20, 40, 200])
    )
    return {
        "company_id": company_id,
        "company_name": rng.choice(COMPANY_NAMES),
        "industry": rng.choice(["Software"] * 4 + ["software", "Freight", "", None]),
        "company_size": rng.choice(["SMB", "Mid", "Enterprise"] * 4 + ["SMB ", None]),
        "region": rng.choice(["North", "South", "NA", None]),
        "plan_tier": rng.choice(
            ["Basic", "Pro", "Enterprise"] * 3 + ["pro", "Legacy", None]
        ),
        "seats_licensed": seats,
        "mrr": rng.choice([None, 0, -1250, 5100, 6900, 6901, 12000, 1_250_000]),
        "signup_date": None if rng.random() < 0.03 else month(signup_offset),
        "is_churned": int(is_churned),
        "churn_month": (
            month(rng.randint(max(signup_offset, -14) - 1, 1))
            if has_churn_month
            else None
        ),
    }


def _generate_measures(
    rng: random.Random, feed: Feed, health: float, seats: int
) -> Record:
    noisy_health = min(max(health + rng.uniform(-0.3, 0.3), 0), 1.1)
    delay = round(35 * (1 - noisy_health)) - 3
    values = {
        USAGE: [
            round(seats * noisy_health),
            rng.choice([0, 50, 3_000_000_000]),
            round(12 * noisy_health),
            rng.randint(-1, 99),
        ],
        SUPPORT: [
            rng.randint(-1, 9),
            round(95 - 85 * noisy_health, 1),
            round(8 * (1.1 - noisy_health)),
        ],
        BILLING: [
            rng.choice([6000] * 5 + [9000, 4500, 0, -700]),
            delay,
            int(delay > 20 and rng.random() < 0.5),
        ],
        PLAN_HISTORY: [
            "Pro",
            seats * (1 + (noisy_health > 0.7)),
            6000 if noisy_health < 0.8 else 9000,
        ],
    }[feed]
    return {
        name: None if rng.random() < 0.08 else value
        for name, value in zip(feed.measures, values)
    }


def _generate_deliveries(
    rng: random.Random,
    feed: Feed,
    companies: list[Record],
    health_by_id: dict[str, float],
) -> list[Record]:
    rows = []
    for company in companies:
        company_id = company["company_id"]
        seats = company["seats_licensed"] or 10
        first_offset = _month_offset(company["signup_date"] or month(-5)) - rng.choice(
            [0, 0, 0, 4, -2]
        )
        last_offset = _month_offset(company["churn_month"] or month(0)) + rng.choice(
            [0, 0, 0, 2, -4]
        )
        delivery_probability = rng.choice([0, 0.4, 0.9, 0.9, 1, 1, 1, 1])
        for offset in range(first_offset, last_offset + 1):
            if rng.random() < delivery_probability:
                for days_after in rng.sample(
                    [-9, 0, 2.5, 3, 7, 7.00001, 10, 80], rng.choice([1, 1, 1, 2, 3])
                ):
                    measures = _generate_measures(
                        rng, feed, health_by_id[company_id], seats
                    )
                    rows.append(
                        make_delivery(company_id, offset, days_after, **measures)
                    )
    # Hourly records spanning the start of daylight saving time in some time zones.
    rows += [
        make_delivery(
            SKEWED_ACCOUNT_ID,
            -11,
            (hour + 0.5) / 24,
            **_generate_measures(rng, feed, 0.4, 40),
        )
        for hour in range(600)
    ]
    rows += [
        make_delivery(unmatched_id, -1, **_generate_measures(rng, feed, 0.2, 10))
        for unmatched_id in rng.sample(UNMATCHED_IDS, 9)
    ]
    return rows + rng.sample(rows, 100)


def _month_offset(day: date) -> int:
    return (day.year - month(0).year) * 12 + day.month - month(0).month


def _generate_edits(rng: random.Random, companies: list[Record]) -> list[Record]:
    updated_ids = [SKEWED_ACCOUNT_ID] * 20 + [
        f"CUST_{rng.randint(120, 170):04d}" for _ in range(90)
    ]
    records = [
        _generate_company(rng, company_id, 0.5) for company_id in updated_ids
    ] + companies[10:20]
    updates = [
        {
            **record,
            "update_id": update_id,
            "changed_at": datetime(2025, 2, 1) + timedelta(days=rng.randint(0, 3)),
        }
        for update_id, record in enumerate(records)
    ]
    return updates + rng.sample(updates, 15)


def _generate_notices(rng: random.Random, company_ids: list[str]) -> list[Record]:
    notices = [
        {
            "notice_id": notice_id,
            "company_id": rng.choice([*company_ids[:40], None, "CUST_99999"]),
            "month": rng.choice(
                [None, month(-20), month(-12), month(-6), month(-6), month(0)]
            ),
            "reason": rng.choice(["too costly", "line one\nline two", "", None]),
            "received_at": datetime(2025, 1, rng.randint(1, 28)),
        }
        for notice_id in range(-20, 130)
    ]
    return notices + rng.sample(notices, 15)


def _generate_csv_lines(rng: random.Random) -> list[Record]:
    lines = make_csv_records(
        "a/companies.csv",
        COMPANIES,
        [
            make_csv_header(COMPANIES),
            "R1,Plain,Freight,SMB,NA,Pro,10,6000,2024-01-01,0,",
            'R2,"Comma, ""and"" quotes",,Mid,West,Basic,0040,-5,2024-02-29,,2024-06-01',
            '"R3","","Back\\"," padded ",West,Pro,"20","9223372036854775807","2024-01-01","1",""',
            f'R4,"{"long, " * 20_000}",,,,,40,1,2024-01-01,7,',
            "R1,Later line,Freight,SMB,NA,Pro,,,2024-01-01,0,",
            "",
            make_csv_header(COMPANIES),
            'R5,"unclosed,,,,,1,1,2024-01-01,0,',
            'R5,in"side,,,,,1,1,2024-01-01,0,',
            'R5,"after"wards,,,,,1,1,2024-01-01,0,',
            "R5,cut short",
            "R5,too,many,,,,1,1,2024-01-01,0,,",
            '"",no id,,,,,n/a,1,2024-01-01,0,',
            "R5,,,,,,1,9223372036854775808,2024-01-01,0,",
            "R5,,,,,,1,1,2024-01-01,2147483648,",
            *[
                f"R5,,,,,,{seats},1,2024-01-01,0,"
                for seats in ["12.0", '"1,250"', "+7", " 7", "1e3", "-", "٧"]
            ],
            *[
                f"R5,,,,,,1,1,{day},0,"
                for day in [
                    "2023-02-29",
                    "2024-1-01",
                    "01/04/2024",
                    "2024-01-01T00",
                    "2024",
                ]
            ],
            " ",
        ],
    )
    for subdir in ("a", "b", "Z"):
        for feed in FEEDS:
            columns = rng.sample(feed.csv_schema.names, len(feed.csv_schema))
            records = [
                {
                    "company_id": f"R{rng.randint(1, 6)}",
                    "month": month(-rng.randint(0, 5)),
                }
                | _generate_measures(rng, feed, rng.random(), 20)
                for _ in range(20)
            ]
            data_lines = [
                ",".join(
                    "" if row[name] is None else str(row[name]) for name in columns
                )
                for row in records
            ]
            lines += make_csv_records(
                f"{subdir}/{feed.name}.csv",
                feed,
                [",".join(columns), *data_lines, "", data_lines[0]],
            )
    hours = ["4", "-4.50", "4.", ".5", "NaN", "Infinity", "1e2", "4d", "9" * 400]
    usage_line = "R1,2024-01-01,1,1,1,1"
    return [
        *lines,
        *make_csv_records(
            "hours.csv",
            SUPPORT,
            [
                make_csv_header(SUPPORT),
                "R1,,1,1,1",
                *[f"R2,2023-03-15,1,{h},0" for h in hours],
            ],
        ),
        *make_csv_records(
            "semicolons.csv",
            USAGE,
            [
                make_csv_header(USAGE).replace(",", ";"),
                usage_line.replace(",", ";"),
                "",
            ],
        ),
        *make_csv_records(
            "quoted_header.csv",
            USAGE,
            [make_csv_header(USAGE).replace("month", '"month"'), usage_line],
        ),
        *make_csv_records(
            "doubled_column.csv",
            USAGE,
            [make_csv_header(USAGE) + ",logins", usage_line + ",1"],
        ),
        *make_csv_records(
            "other_feed.csv", USAGE, [make_csv_header(BILLING), "R1,2024-01-01,1,1,1"]
        ),
        *make_csv_records("empty_header.csv", USAGE, ["", usage_line]),
        *make_csv_records("no_header.csv", USAGE, [usage_line], first_line_no=2),
        *make_csv_records("only_header.csv", BILLING, [make_csv_header(BILLING)]),
    ]
