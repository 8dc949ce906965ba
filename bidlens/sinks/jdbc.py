"""Report tables in a relational database through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to ``table``; the table is created with Spark's default types when absent."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def append_jdbc_batched(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 1000,
    max_connections: int | None = None,
    isolation_level: str = "READ_COMMITTED",
) -> None:
    """Insert rows in batches with one transaction per partition; an insert error fails the job.

    ``max_connections`` caps the number of concurrent connections (Spark
    coalesces to that many partitions before writing).
    """
    writer = (
        df.write.mode("append")
        .option("batchsize", str(batch_size))
        .option("isolationLevel", isolation_level)
    )
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    writer.jdbc(url, table, properties=properties or {})
