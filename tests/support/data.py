"""Helpers for reading and writing folders of input tables without Spark."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicframe.sources.tables import SCHEMAS
from civicframe.sql_statements import load_sql_statements


class DataSet:
    """A read-only folder of Parquet input tables."""

    def __init__(self, path):
        self.path = str(path)

    def rows(self, table):
        """Return all rows of a table as dicts."""
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def stated(self, query_name):
        """Run one of the library's SQL statements in DuckDB and return the rows as dicts."""
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                if Path(f"{self.path}/{table}.parquet").exists():
                    connection.read_parquet(f"{self.path}/{table}.parquet").create_view(
                        table
                    )
            result = connection.sql(load_sql_statements()[query_name])
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


class DataFolder(DataSet):
    """A writable folder of Parquet input tables."""

    def __init__(self, path):
        super().__init__(path)
        Path(path).mkdir(parents=True, exist_ok=True)

    def put(self, **tables):
        """Write each named input table from a list of tuples, and return the folder's path."""
        for table, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), f"{self.path}/{table}.parquet"
            )
        return self.path
