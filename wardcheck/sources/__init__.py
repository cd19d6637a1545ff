"""Table sources and sinks."""

from wardcheck.sources.releases import Releases
from wardcheck.sources.storage import (
    ParquetTable,
    conform,
    path_exists,
    read_csv,
    read_jdbc,
    read_parquet_optional,
    read_table,
    write_csv,
    write_jdbc,
    write_partitioned,
)

__all__ = ["ParquetTable", "Releases", "conform", "path_exists", "read_csv", "read_jdbc", "read_parquet_optional", "read_table",
           "write_csv", "write_jdbc", "write_partitioned"]
