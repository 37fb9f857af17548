"""Helpers for comparing query results with each other and with DuckDB, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# These columns need looser tolerances because sums of large terms that nearly cancel lose precision.
_ABSOLUTE_TOLERANCES = {"cci": 1e-6, "cci_prev": 1e-6, "ad_line": 1e-3}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, comparing floats within a tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            matches = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=_ABSOLUTE_TOLERANCES.get(name, 1e-9),
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == e
                    for a, e in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ],
                bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not mismatch_indices.size, (
            f"{mismatch_indices.size} rows differ in {name}, such as\n"
            f"  actual   {actual.take(mismatch_indices[:1]).to_pylist()}\n"
            f"  expected {expected.take(mismatch_indices[:1]).to_pylist()}"
        )
