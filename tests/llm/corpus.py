"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import ROOT, collect_rows, run_sql

SYLLABLES = {
    "en": "th an er on re in ed nd ha at".split(),
    "de": "sch ung ge be keit ß ö ü pf tz".split(),
    "fr": "eau oi é è ç ment que ier aux ê".split(),
    "es": "ción os ñ ja í ó ez do ll mi".split(),
}

# Column names the operators use internally, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "bytes",
        "copies",
        "copy",
        "root",
        "fingerprint",
        "words",
        "lines",
        "dropped",
    ),
    *(
        "order",
        "stripe",
        "base",
        "rank",
        "start",
        "tokens",
        "rate",
        "measures",
        "failure_bits",
    ),
    *("n_words", "hash", "codes", "count", "domain", "payload", "a.b", "odd `name`"),
)


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate a sentence of synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(f"{lang}{seed}")
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)) for _ in range(n_words))
    return " ".join(map("".join, words)) + "."


EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (2, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r "),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, generate_text(6)),
    (6, generate_text(60)),
    (None, generate_text(7)),
    (None, generate_text(8)),
    (None, None),
    (-(2**63), generate_text(1)),
    (2**63 - 1, "ÀB c \x00 İK 😀 <|endoftext|>\r\n" + generate_text(9)),
    (10, generate_text(10, 40_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a null column per conflicting name, typed as a map so it can't be grouped or sorted."""
    null_map = F.lit(None).cast("map<string, int>")
    return rows.select(
        "*", *(null_map.alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_row_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows, optionally just `columns`, into a Counter for order-independent comparison."""
    return Counter(collect_rows(rows.select(*columns) if columns else rows))


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a reference SQL file from the `llm` subpackage and return its result."""
    return run_sql(
        (ROOT / "llm" / "sql" / f"{query_name}.sql").read_text(encoding="utf-8"),
        data_dir,
    )
