"""Topic logs: Spark's Kafka source columns, read in batch or as a stream.

A topic log is either a Kafka cluster or a folder of Parquet files holding the
Kafka source's columns (key, value, topic, partition, offset, timestamp,
timestampType). Both readers return the same columns, so every decoder works on
either, in batch and in streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.schemas import TOPIC_LOG


def _folder_and_glob(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file path becomes (its folder, its name as a glob filter); a folder stays.

    The path's own file system tells which it is, so addresses of any kind work.
    """
    address = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = address.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if system.getFileStatus(address).isDirectory():
        return path, None
    return address.getParent().toString(), address.getName()


def read_topic_log(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """Bounded read of a topic folder from its first offset."""
    df = spark.read.schema(TOPIC_LOG).parquet(path)
    return df.filter(F.col("topic").isin(*topics)) if topics else df


def stream_topic_log(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same topic folder as a stream, from the earliest record.

    Files are the unit of progress: every file is read exactly once, in
    micro-batches of at most ``max_files_per_trigger`` files. Files that retention has
    removed before they were read are passed over.
    """
    folder, name = _folder_and_glob(spark, path)
    reader = spark.readStream.schema(TOPIC_LOG).option("ignoreMissingFiles", "true")
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    return df.filter(F.col("topic").isin(*topics)) if topics else df


def stream_kafka(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Subscribe to Kafka topics from the earliest offset, tolerating lost offsets.

    Needs the Kafka connector on the classpath; the columns match the topic folders.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .load()
    )


def read_kafka(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Bounded read of Kafka topics from the earliest to the latest offset."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("failOnDataLoss", "false")
        .load()
    )
