"""Writing messages to a topic and the live table to a database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(records: DataFrame, path: str | None = None, kafka: dict | None = None,
            topic: str | None = None, partitions: int | None = None) -> None:
    """Publish ``key``/``value`` records, in ``source_offset`` order within each key.

    With ``kafka`` options the records go to a Kafka topic with ``acks=all``
    and ``source_offset`` as a record header; a failed write raises and fails
    the job. A topic keeps one key's records in order only if one task sends
    them, so they are hash partitioned by key, as the topic's partitioner does.
    Without ``kafka`` they are written as Parquet files under ``path``, each
    holding a range of keys and offsets in order, so that several tasks share a
    key with many records.
    """
    if kafka is not None:
        n = partitions or records.sparkSession.sparkContext.defaultParallelism
        ordered = records.repartition(n, "key").sortWithinPartitions("key", "source_offset")
        out = ordered.select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            F.array(F.struct(F.lit("source_offset").alias("key"),
                             F.col("source_offset").cast("string").cast("binary").alias("value"))).alias("headers"))
        w = out.write.format("kafka").option("kafka.acks", "all").option("includeHeaders", "true")
        for k, v in kafka.items():
            w = w.option(k if k.startswith("kafka.") else f"kafka.{k}", v)
        w.option("topic", topic).save()
        return
    records.repartitionByRange("key", "source_offset").sortWithinPartitions("key", "source_offset") \
        .write.mode("overwrite").parquet(path)


def read_published(spark, path: str) -> DataFrame:
    """Records as a reader sees them: one per ``source_offset``, repeats from a retry skipped."""
    return spark.read.parquet(path).dropDuplicates(["source_offset"])


def upsert_jdbc(rows: DataFrame, url: str, table: str, staging: str, properties: dict,
                by_event_time: bool = False, attempts: int = 3) -> None:
    """Upsert one row per train into a database table: staging write, then one merge statement.

    ``rows`` (the live table's columns) are written to ``staging`` with Spark's
    JDBC writer in batches; the merge then runs as a single
    ``INSERT ... ON CONFLICT`` statement on the driver's JDBC connection and is
    retried at most ``attempts`` times in all before the error is raised, which
    fails the micro-batch and the stream. Used from ``foreachBatch``.
    """
    from railpulse.operators.store import jdbc_merge_statement

    rows.write.mode("overwrite").option("truncate", "true").option("batchsize", 1000) \
        .jdbc(url, staging, properties=properties)
    jvm = rows.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    statement = jdbc_merge_statement(table, staging, by_event_time)
    for attempt in range(1, attempts + 1):
        conn = None
        try:
            conn = jvm.java.sql.DriverManager.getConnection(url, props)
            conn.setAutoCommit(False)
            st = conn.createStatement()
            st.executeUpdate(statement)
            conn.commit()
            return
        except Exception:
            if conn is not None:
                conn.rollback()
            if attempt == attempts:
                raise
        finally:
            if conn is not None:
                conn.close()
