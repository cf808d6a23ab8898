"""Compare query results ignoring row order, with a tolerance for floating-point error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.sources.schemas import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, schema in SCHEMAS.items():
            path = Path(data_dir, f"{name}.parquet")
            relation = connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            )
            # Load into a table: Parquet statistics omit NaN, so predicate pushdown could drop it.
            relation.select(
                *[column.split()[0] for column in schema.split(", ")]
            ).create(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows are equal as multisets."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual.to_pylist() == expected.to_pylist()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = _to_sorted_table(df.select(*columns) if columns else df, doubles_last=False)
    return [tuple(row.values()) for row in table.to_pylist()]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table, doubles_last: bool = True) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(
        table.schema, key=lambda f: doubles_last and pa.types.is_floating(f.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields]
    ).combine_chunks()
