"""Reading and writing tables: Parquet tables, partitioned datasets, CSV and JDBC.

A table is a folder of Parquet files.  ``ParquetTable`` also accepts read-only files
that hold rows loaded earlier (for instance a table delivered as one file), so an
insert-only load appends new files next to them instead of copying the old rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet dataset, or None when the path does not exist, so that checks depending
    on an unpublished dataset can be skipped instead of failing."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class ParquetTable:
    """An append-only Parquet table.

    ``location`` receives all writes.  ``base_files`` are read-only Parquet paths that
    belong to the table as well, e.g. the rows of earlier loads.
    """

    location: str
    schema: T.StructType
    base_files: tuple[str, ...] = field(default_factory=tuple)

    def create_if_absent(self, spark: SparkSession) -> bool:
        """Create the table folder with its schema and no rows; False if it existed."""
        if path_exists(spark, self.location):
            return False
        spark.createDataFrame([], self.schema).write.mode("append").parquet(self.location)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        paths = list(self.base_files)
        if path_exists(spark, self.location):
            paths.append(self.location)
        if not paths:
            return spark.createDataFrame([], self.schema)
        return conform(spark.read.schema(self.schema).parquet(*paths), self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows by column name, cast to the table schema."""
        conform(df, self.schema).write.mode("append").parquet(self.location)

    def replace(self, df: DataFrame) -> None:
        """Replace the rows under ``location`` by those of ``df``."""
        conform(df, self.schema).write.mode("overwrite").parquet(self.location)

    def is_empty(self, spark: SparkSession) -> bool:
        return self.read(spark).isEmpty()


def write_partitioned(df: DataFrame, path: str, partition_column: str,
                      sort_columns: list[str] | None = None) -> None:
    """Write a dataset partitioned by one column, replacing only the partitions present.

    Rows are rebalanced on the partition column: adaptive execution splits a partition
    value that holds a large share of the rows over several tasks (and files) and
    merges small ones, without a sampling pass over the input.  Files come out sorted
    by the sort columns.  ``dynamic`` overwrite mode keeps every stored partition that
    the new rows do not touch.
    """
    keys = [partition_column, *(sort_columns or [])]
    writer = (df.hint("rebalance", partition_column)
              .sortWithinPartitions(*keys)
              .write.partitionBy(partition_column))
    if path_exists(df.sparkSession, path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        # Nothing is stored yet, so a plain write has the same result without staging
        # every partition folder for a rename.
        writer.mode("errorifexists").parquet(path)


# Stands for an unquoted empty field while reading, so that "" stays an empty string.
_UNQUOTED_EMPTY = "\x00"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV with quoted fields, doubled quotes and embedded newlines.

    White space around fields is kept and an unquoted empty field is null.  Types are
    inferred from the text unless a schema is given.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", _UNQUOTED_EMPTY).option("emptyValue", ""))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write headed CSV, overwriting: fields quoted when needed, inner quotes doubled,
    nulls as empty unquoted fields, empty strings as ``""``, white space kept."""
    (df.write.mode("overwrite").option("header", header)
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "").option("emptyValue", '""')
       .csv(path))


def read_jdbc(spark: SparkSession, url: str, *, table: str | None = None,
              query: str | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or a query result from a relational database.

    With ``partition_column`` and bounds, the read is split into ``num_partitions``
    range queries that executors run in parallel.  A query is wrapped as a derived
    table so that it can be partitioned as well.  Bounds only decide the split; rows
    outside them are still read.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) AS wardcheck_source"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Append (or overwrite) rows into a database table, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
