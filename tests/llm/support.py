"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from guildhall.storage.scratch import new_scratch_path

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row lines dropped position text_hash n_lines count score guess held_back shard kind records spans "
    "representative n_shingles component_id item_id start end offset tile vector turns layout _slot _salt"
).split()


def stored(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    """Write rows to two Parquet files, adding a column for each conflicting name, and read them back."""
    table = pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))
    for name in sorted(set(CONFLICTING_COLUMNS) - set(schema)):
        table = table.append_column(name, pa.repeat("extra", len(table)))
    folder = Path(new_scratch_path(spark, "input").removeprefix("file:"))
    folder.mkdir(parents=True)
    pq.write_table(table[: len(table) // 2], folder / "a.parquet")
    pq.write_table(table[len(table) // 2 :], folder / "b.parquet")
    return spark.read.parquet(str(folder))


def create_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return stored(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate words with a Zipf-like distribution: a few are frequent and most are rare."""
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def read_table_rows(folder: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(folder / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def run_sql(folder: Path, table_name: str, sql: str) -> list[tuple]:
    connection = duckdb.connect(config={"threads": 2})
    connection.sql(f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'")
    return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(name in get_physical_plan(df) for name in ("Python", "Pandas", "Arrow"))
