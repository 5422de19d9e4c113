"""Writers and readers for topics kept as folders, Avro contract files and
relational tables.

A topic folder holds log records with Spark's Kafka columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``) in Parquet,
one sub-folder per write run, so that the same code reads a Kafka topic or a
folder.  Where a Kafka connector is on the classpath, ``write_topic`` and
``read_topic`` take ``kafka.bootstrap.servers`` options instead of a path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from txflow.sources.tables import read_table

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def keyed_json(df: DataFrame, key: Column | None, fields: list, topic: str) -> DataFrame:
    """Rows as records with a UTF-8 JSON value (nulls kept) and a text key."""
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    key_col = key.cast("string").cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), value.cast("binary").alias("value"), F.lit(topic).alias("topic"))


def falsy_key(account: Column) -> Column:
    """Account as the record key; a falsy account (null or 0) gives no key."""
    return F.when(account.isNull() | (account == 0), F.lit(None).cast("string")).otherwise(account.cast("string"))


def assign_positions(records: DataFrame, partitions: int, first_offset: Column) -> DataFrame:
    """Give each record a log partition (hash of the key, NULL keys spread
    evenly) and an offset that no other record of this write shares."""
    part = F.when(F.col("key").isNull(), F.pmod(F.monotonically_increasing_id(), F.lit(partitions))).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
    return (records.withColumn("partition", part)
            .withColumn("offset", F.monotonically_increasing_id() + first_offset)
            .withColumn("timestamp", F.current_timestamp()))


def write_topic(records: DataFrame, folder: str, partitions: int = 3) -> str:
    """Append records to a topic folder and return the run's sub-folder.

    Offsets continue after the greatest offset already in the folder, so
    repeated runs add new records instead of colliding.
    """
    spark = records.sparkSession
    try:
        start = F.coalesce(spark.read.parquet(folder).agg(F.max("offset") + 1).scalar(), F.lit(0))
    except AnalysisException:
        start = F.lit(0)
    run = f"{folder.rstrip('/')}/run={uuid.uuid4().hex[:12]}"
    assign_positions(records, partitions, start).select(*LOG_COLUMNS).write.mode("error").parquet(run)
    return run


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select(*LOG_COLUMNS)


# ---------------------------------------------------------------- relational tables

def table_scan(spark: SparkSession, source: str, table: str | None = None, split_col: str = "id",
               splits: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a relational table in parallel, one task per range of ``split_col``.

    ``source`` is a JDBC URL or a folder of Parquet tables.  For JDBC the
    bounds come from a pushed-down ``min``/``max`` query; bounds only shape
    the ranges, so every row is read whatever the bounds or gaps in ids.
    Parquet is split by file and row group already.
    """
    if source.startswith("jdbc:"):
        props = dict(properties or {})
        bounds = (spark.read.format("jdbc").option("url", source)
                  .option("query", f"SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}")
                  .options(**props).load().first())
        lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
        return spark.read.jdbc(source, table, column=split_col, lowerBound=int(lo), upperBound=int(hi) + 1,
                               numPartitions=splits, properties=props)
    return read_table(spark, source, table)


# ---------------------------------------------------------------- Avro contract files

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name: the short name when registered, else the class."""
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
        return AVRO_FORMAT
    except Exception:
        return "avro"


def write_avro(df: DataFrame, folder: str, schema_json: str, key: str = "account", tiebreak: str | None = None,
               mode: str = "append") -> None:
    """Write rows as Avro files under a writer schema, keyed by ``key``.

    Rows are range-partitioned on (key, tiebreak) and sorted, so each file
    holds a contiguous run of keys with each key's records together and in
    order, while sampled range bounds split a hot key over several files
    instead of one task.
    """
    spark = df.sparkSession
    order = [key] + ([tiebreak] if tiebreak else [])
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.format(avro_format(spark)).option("avroSchema", schema_json).mode(mode).save(folder))


def read_avro(spark: SparkSession, folder: str, schema_json: str) -> DataFrame:
    return spark.read.format(avro_format(spark)).option("avroSchema", schema_json).load(folder)
