"""Helpers for building test tables and comparing results."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swimshed.queries.statements import expand_subqueries
from swimshed.sources.schemas import INPUT_SCHEMAS, to_ddl


class DuckDBTables:
    """Run DuckDB queries against the Parquet input tables in a data directory."""

    def __init__(self, data_dir):
        self.connection = duckdb.connect(config={"temp_directory": ""})
        for table_name in INPUT_SCHEMAS:
            self.connection.read_parquet(
                f"{data_dir}/{table_name}.parquet"
            ).create_view(table_name)

    def __call__(self, text):
        return self.connection.sql(expand_subqueries(text)).to_arrow_table()

    def rows(self, text):
        return self(text).to_pylist()


def create_arrow_table(columns, rows):
    """Create an Arrow table from tuples in column order or from dicts, where omitted columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    )


def create_input_df(spark, table_name, rows):
    return spark.createDataFrame(create_arrow_table(INPUT_SCHEMAS[table_name], rows))


def write_input_tables(data_dir, **tables):
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name, columns in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def collect_tuples(df, *columns):
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_table(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing doubles with a 1e-8 relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not field.type.num_fields
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        expected_values = expected[field.name].to_pylist()
        if field.type == pa.float64():
            expected_values = [
                value if value is None else pytest.approx(value, rel=1e-8, abs=1e-13)
                for value in expected_values
            ]
        assert actual[field.name].to_pylist() == expected_values, field.name
