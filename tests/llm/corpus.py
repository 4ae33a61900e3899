"""Small synthetic corpora for tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' temporary columns, plus two that need quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "count",
    "rank",
    "draw",
    "node",
    "suspect",
    "row_id",
    "_salt",
    "_slice",
    "a.b",
    "c d",
)

_SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo",
    "zo": "sch ber ung zo lich ver ä ö",
    "ру": "ст ро ва ли ко ны жи",
}


def prose(num_words: int, seed: int, lang: str = "ka") -> str:
    """Generate random sentences in a synthetic language."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    words = []
    for index in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4))))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + "." * (rng.random() < 0.1 or index == num_words - 1))
    return " ".join(words)


def ascii_lower_bytes(text: str | None) -> bytes:
    """Encode the text as UTF-8 and lowercase ASCII letters only. Null is treated as an empty string."""
    return (text or "").encode().lower()


def make_edge_case_rows() -> list[tuple]:
    """Build edge-case document rows.

    Covers nulls in every column, empty, blank and very long texts, unusual characters, and duplicate texts and rows.
    """
    texts = [
        None,
        "",
        " \t\r\n",
        "A b",
        "a B",
        "a  b",
        "É",
        "é",
        "12 34 !?",
        "x\x00y\x1cz\xa0w v",
        "😀 ß İ\x0bok",
    ]
    rows = [(n, text, "ka", "ab"[n % 2]) for n, text in enumerate(texts)]
    rows += [
        (
            20 + n,
            prose(40, n % 5),
            "ka" if n % 3 else None,
            (None, "a", "B", "é")[n % 4],
        )
        for n in range(12)
    ]
    return [
        *rows,
        rows[-1],
        (None, prose(30, 8), None, None),
        (-(2**63), prose(90_000, 9), "ka", ""),
    ]


def make_docs_df(
    spark: SparkSession, rows: Sequence[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with the given number of partitions."""
    return make_dataframe(spark, SCHEMA, rows).repartition(partitions)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` and ``extra_columns`` as string columns, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_columns))
    )
