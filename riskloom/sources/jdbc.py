"""Relational stores for the feature table and the prediction log, over JDBC.

Reads are split into ``num_partitions`` range scans on a numeric or time
column so the database is read in parallel.  Appends are replay-safe: each
row carries the writing query's name and batch id, and the rows of that batch
are deleted before the batch is written again.  The JDBC driver jar of the
database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int = 1, columns: list[str] | None = None) -> DataFrame:
    """Read ``table``; with a partition column, as ``num_partitions`` parallel range scans."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select(*columns) if columns else df


def _delete_batch(spark: SparkSession, url: str, table: str, properties: dict,
                  query_name: str, batch_id: int) -> None:
    props = spark._jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE query_name = ? AND batch_id = ?")
        stmt.setString(1, query_name)
        stmt.setLong(2, batch_id)
        stmt.executeUpdate()
        stmt.close()
    finally:
        conn.close()


def append_batch(df: DataFrame, url: str, table: str, properties: dict, query_name: str,
                 batch_id: int, batch_size: int = 10_000, table_exists: bool = True) -> None:
    """Append one micro-batch; a replay of the same batch id replaces the earlier rows."""
    spark = df.sparkSession
    if table_exists:
        _delete_batch(spark, url, table, properties, query_name, batch_id)
    (df.withColumn("query_name", F.lit(query_name)).withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
       .option("batchsize", str(batch_size)).options(**properties).save())


def batch_appender(url: str, table: str, properties: dict, query_name: str):
    """A ``foreachBatch`` function appending each micro-batch replay-safely over JDBC."""
    def _append(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, url, table, properties, query_name, batch_id)
    return _append
