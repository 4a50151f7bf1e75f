"""Helpers for writing small input tables and comparing query results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from turnout.plans import specifications
from turnout.sources.schemas import SCHEMAS


def write_table(
    path: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Write one Parquet file from mappings or tuples of leading columns; omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_input_tables(input_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        write_table(
            input_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(input_dir)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a directory."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def run_specification(input_dir: str, relation_name: str) -> pa.Table:
    """Run the reference SQL for the named relation."""
    return run_sql(input_dir, specifications.build_query(relation_name))


def to_pandas(table: pa.Table | DataFrame) -> pd.DataFrame:
    """Convert to pandas, using nullable Int64 so ID columns with nulls keep their precision."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    actual_counts, expected_counts = (
        Counter(map(_normalize_row, t.to_pylist())) for t in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        actual_counts == expected_counts
    ), f"{len(extra)} surplus rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"


def _normalize_row(row: Mapping) -> tuple:
    return tuple("NaN" if value != value else value for value in row.values())
