"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.landing import LANDING_TABLES

ts = datetime.fromisoformat


def make_arrow_table(schema: StructType, data: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, data: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with size statistics available to Spark, as they would be for a stored table."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, data), schema)


def make_order(
    order_id,
    product_id=10,
    quantity=1,
    customer_id=1,
    ordered="2019-05-01 12:00",
    received=None,
) -> tuple:
    """Build a staged transaction row. The received timestamp defaults to the order timestamp."""
    return (
        order_id,
        ordered and ts(ordered),
        product_id,
        quantity,
        customer_id,
        ts(received or ordered),
    )


def transactions(spark: SparkSession, *orders: tuple) -> DataFrame:
    return make_df(spark, schemas.RECEIVED_TRANSACTIONS, orders)


def make_sales_df(spark: SparkSession, purchases: Iterable[tuple]) -> DataFrame:
    """Build a narrow sales fact table for store 1 from (timestamp, customer, product, amount) tuples."""
    fact_rows = [
        (order_id, order_date, customer_id, product_id, 1, 1, Decimal(amount))
        for order_id, (order_date, customer_id, product_id, amount) in enumerate(
            purchases
        )
    ]
    return make_df(spark, schemas.SALES, fact_rows)


def write_parquet(path: Path, schema: StructType, data: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, data), path)
    return str(path)


def write_landing(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all landing tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in LANDING_TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def sort_rows(data: Iterable[tuple]) -> list[tuple]:
    """Sort rows by a null-safe key that ignores floats, so two lists can be compared as multisets."""
    return sorted(
        data,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sort_rows(collect_tuples(result, *columns))


def texts(data: Iterable[tuple]) -> list[str]:
    """Format each row as a string such as 'North | 80.00 | None', preserving decimal scale."""
    return [" | ".join(map(str, row)) for row in data]


def run_sql(landing_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for name in LANDING_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{landing_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert _schema_string(actual) == _schema_string(expected)
    approx_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows(expected)
    ]
    assert rows(actual) == approx_rows


def physical_plan(df: DataFrame) -> str:
    """Return the full initial physical plan of `df` as formatted explain output."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
