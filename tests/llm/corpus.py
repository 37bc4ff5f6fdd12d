"""Small test corpora. All texts, names and numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Three synthetic languages, each with its own syllables.
SYLLABLES = {
    "aa": "ka lo mi na pu ra si to".split(),
    "bb": "sch ung ein ber ück ach tz".split(),
    "cc": "é eau oi ll que ée gn ç".split(),
}

# Column names that collide with the operators' intermediate columns or need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row draw document hash salt count size copy start spans words a.b".split()
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_typical_rows(count: int) -> list[tuple]:
    """Generate distinct documents in three languages, about half of them from one source."""
    rows = []
    for n in range(count):
        lang = list(SYLLABLES)[n % 3]
        rows.append(
            (
                n,
                generate_text(n, 20 + n * 37 % 150, lang),
                lang,
                f"src{n % 2 and n % 7}",
            )
        )
    return rows


EDGE_CASE_ROWS = [
    (1000, None, "aa", "src0"),
    (1001, "", None, None),
    (1002, " \t\n ", "bb", "src1"),
    (1003, "12 + 34 = 46", None, "src1"),
    (1004, generate_text(1004, 9_000), "aa", None),
    (1005, generate_text(1005, 30), "aa", "src2"),
    (1005, generate_text(1005, 30), "aa", "src2"),
    (1006, generate_text(1006, 30), "aa", "src2"),
    (1006, generate_text(2006, 40), "aa", "src2"),
    (1007, generate_text(1005, 30), "aa", "src3"),
    (None, generate_text(1008, 25), "aa", "src3"),
    (None, None, None, None),
    (-5, "Kalo  😀 MÍNA\u00a0pura\x0bsito\r\n", "aa", ""),
]


def make_corpus(
    spark: SparkSession, rows: list[tuple], *output_names: str
) -> DataFrame:
    """Build a documents DataFrame whose extra columns collide with intermediate and output names."""
    extra_columns = {
        name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *output_names)
    }
    return create_local_df(spark, rows, SCHEMA).withColumns(extra_columns)


def own_columns(row: dict) -> tuple:
    """Assert that the conflicting columns are unchanged and return the ``SCHEMA`` column values."""
    assert all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)
    return row["doc_id"], row["text"], row["lang"], row["source"]
