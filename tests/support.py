"""Helpers for building small test tables and comparing results. All people and products are fictional."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from guildhall.schemas import ENTITIES
from guildhall.sources.delivery import SOURCE_SCHEMAS

SCHEMAS = SOURCE_SCHEMAS | {entity.table: entity.schema for entity in ENTITIES}
OLD_LOAD_TIME = datetime(2024, 1, 1, 2)


def add_file(folder: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Add one Parquet file to a table's directory. Columns missing from a row are null."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all twelve tables to `folder` and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def person(role: str, number: int, **changes) -> dict:
    return {
        f"{role}_id": number,
        f"{role}_name": f"{role} {number}",
        f"{role}_address": f"{number} Test Street",
        f"{role}_birthday": date(1980, 1, 1),
        f"{role}_email": f"{role}{number}@mail.test",
        "load_dttm": OLD_LOAD_TIME,
    } | changes


def customer(number: int, **changes) -> dict:
    return person("customer", number, **changes)


def craftsman(number: int, **changes) -> dict:
    return person("craftsman", number, **changes)


def product(
    number: int, price: str | None = "10", kind: str | None = "toys", **changes
) -> dict:
    return {
        "product_id": number,
        "product_name": f"product {number}",
        "product_description": "handmade",
        "product_type": kind,
        "product_price": price and Decimal(price),
        "load_dttm": OLD_LOAD_TIME,
    } | changes


def make_fact(
    number: int,
    created: str | None = "2024-01-10",
    completed: str | None = None,
    **changes,
) -> dict:
    return {
        "order_id": number,
        "product_id": 1,
        "craftsman_id": 1,
        "customer_id": 1,
        "order_created_date": created and date.fromisoformat(created),
        "order_completion_date": completed and date.fromisoformat(completed),
        "order_status": "done" if completed else "created",
        "load_dttm": OLD_LOAD_TIME,
    } | changes


def order(
    number: int,
    created: str | None = "2024-01-10",
    completed: str | None = None,
    **changes,
) -> dict:
    """Build an order row for customer, craftsman and product 1 that is compatible with every source schema."""
    return (
        customer(1)
        | craftsman(1)
        | product(1)
        | make_fact(number, created, completed)
        | changes
    )


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the twelve tables in `folder` registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in SCHEMAS:
        path = Path(folder, f"{table_name}.parquet")
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns or expressions (default: all columns) from a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not (unexpected or missing), (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )
