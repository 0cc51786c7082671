"""Read and write a directory of source tables without Spark."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def write_rows(path, table_name, rows):
    """Write tuples or dicts to a single Parquet file using the schema of `table_name`."""
    columns = [column.split()[:2] for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class Tables:
    def __init__(self, folder):
        self.folder = Path(folder)
        self.dir = str(folder)

    @classmethod
    def write(cls, folder, **rows_by_table):
        for table_name, rows in rows_by_table.items():
            write_rows(Path(folder, f"{table_name}.parquet"), table_name, rows)
        return cls(folder)

    def deliver(self, table_name, rows):
        """Append rows as a new Parquet file to a table stored as a directory."""
        table_dir = self.folder / f"{table_name}.parquet"
        write_rows(
            table_dir / f"delivery-{len(list(table_dir.glob('*')))}.parquet",
            table_name,
            rows,
        )

    def rows(self, table_name):
        return pq.read_table(self.folder / f"{table_name}.parquet").to_pylist()

    def sql(self, query):
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                path = self.folder / f"{table_name}.parquet"
                if path.exists():
                    files = path / "*.parquet" if path.is_dir() else path
                    connection.read_parquet(str(files)).create_view(table_name)
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]
