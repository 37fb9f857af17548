"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "_row_id",
    "_serial",
    "_part",
    "_id",
    "_further",
    "count",
    "label",
    "given",
    "key",
    "a.b",
)


def generate_text(
    num_words: int, seed: int, alphabet: str = "abdeghiklmnoprstu"
) -> str:
    """Generate random words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts, with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


LONG_TEXT = generate_text(220_000, 0)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, generate_text(60, 1)),
    (5, generate_text(60, 1)),
    (6, generate_text(60, 2)),
    (6, generate_text(60, 3)),
    (7, "\0 😀 É  x"),
    (None, generate_text(60, 4)),
    (None, None),
]


def make_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Create documents with null, empty and very long texts, duplicate rows, and duplicate and null ids.

    Extra columns, all set to ``mine``, test for column name collisions.
    """
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *conflicting_columns], F.lit("mine")
    )
    return make_df(spark, "doc_id long, text string", EDGE_CASE_ROWS).withColumns(
        extra_columns
    )


def assert_preserves_edge_case_rows(result: pa.Table) -> None:
    """Assert that there is one row per edge-case row, column names are unique, and the extra columns are unchanged."""
    assert sorted(result["doc_id"].to_pylist(), key=str) == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=str
    )
    assert len(set(map(str.lower, result.column_names))) == result.num_columns
    assert all(
        set(result[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )


def collect_by_doc_id(rows: DataFrame | pa.Table, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, with a single value for one column or a tuple for several."""
    records = (
        (rows.toArrow() if isinstance(rows, DataFrame) else rows)
        .select(["doc_id", *columns])
        .to_pylist()
    )
    return {
        row["doc_id"]: (
            row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        )
        for row in records
    }
