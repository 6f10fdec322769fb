"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seatwise.session import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "text_hash",
    "row_hash",
    "node",
    "group",
    "member",
    "kept",
    "n_copies",
    "spans",
    "rank",
]

SYLLABLES = {
    "north": "ka ko ku sk st ør å ø ny hv".split(),
    "south": "la li lo ma mi ción ez ue ña re".split(),
    "east": "жа ни ко ва ст ло ми ре ду чи".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "south") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal names."""
    df = create_literal_df(spark, rows, "doc_id long, text string").coalesce(partitions)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
