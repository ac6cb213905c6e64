"""Helpers for building small test inputs. Rows are dictionaries; omitted columns are null."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.sources.catalog import INPUT_SCHEMAS, table_path

BASE_TIME = datetime(2024, 1, 15, tzinfo=UTC)

_sequence_counter = count(1)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-15 00:00 UTC."""
    return BASE_TIME + timedelta(**offset)


def epoch_ms_at(**offset: float) -> int:
    """Return ``timestamp_at(**offset)`` in epoch milliseconds."""
    return round(timestamp_at(**offset).timestamp() * 1000)


def view(mid: str | None, ts: int, **fields: object) -> dict:
    """Build a page view with an auto-incrementing arrival number."""
    defaults = {
        "arrival_no": next(_sequence_counter),
        "arrived_at": BASE_TIME,
        "during_time": 1,
    }
    return {**defaults, "mid": mid, "ts": ts, **fields}


def make_message(value: object, **fields: object) -> dict:
    """Build a message with an auto-incrementing offset, serialising a dictionary value as JSON."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    defaults = {
        "msg_partition": 0,
        "msg_offset": next(_sequence_counter),
        "arrived_at": BASE_TIME,
    }
    return {**defaults, "topic": "RAW", "msg_value": payload, **fields}


def make_cdc_message(
    table: str, kind: str, arrived_at: datetime = BASE_TIME, **data: object
) -> dict:
    """Build a message for the database CDC topic."""
    return make_message(
        {"table": table, "type": kind, "data": data}, arrived_at=arrived_at
    )


def make_order_header(order_id: int, **fields: object) -> dict:
    """Build an order header whose creation time defaults to 2024-01-15 09:00."""
    return {
        "id": order_id,
        "create_time": "2024-01-15 09:00:00",
        "arrived_at": BASE_TIME,
        **fields,
    }


def make_order_line(detail_id: int, order_id: int | None, **fields: object) -> dict:
    """Build an order line."""
    return {"id": detail_id, "order_id": order_id, "arrived_at": BASE_TIME, **fields}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples. Tuple values must be in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect and sort rows, nulls first. Return scalars for a single column, otherwise tuples."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


class DataFolder:
    """A directory of input tables in which each appended batch is a new Parquet file."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        for name in INPUT_SCHEMAS:
            Path(self.table(name)).mkdir(parents=True)
        self.deliver(**dict.fromkeys(INPUT_SCHEMAS, ()))

    def table(self, name: str) -> str:
        """Return the path of the named table."""
        return table_path(self.path, name)

    def deliver(self, **tables: Iterable[dict]) -> str:
        """Append rows to the named tables and return the root directory path."""
        for name, rows in tables.items():
            table = pa.Table.from_pylist(
                list(rows), to_arrow_schema(INPUT_SCHEMAS[name])
            )
            pq.write_table(
                table, f"{self.table(name)}/{next(_sequence_counter):08d}.parquet"
            )
        return self.path
