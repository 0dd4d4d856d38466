"""Command line: keep the node, edge, metadata and error stores current from an event log.

    python -m graphloom.streaming SOURCE STORES_DIR [--kafka] [--once] [--every "10 seconds"]

SOURCE is a topic folder or, with ``--kafka``, the addresses of Kafka servers. The
stores and the dead letters are written below STORES_DIR, beside the stream's checkpoint: a
later start goes on where the last one stopped. A bounded run (``--once``) ends with a report.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from graphloom.sources.topics import stream_kafka, stream_topic_log
from graphloom.streaming.ingest import TOPICS, ingest_report, start_ingest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="graphloom.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("source")
    parser.add_argument("stores_dir")
    parser.add_argument("--kafka", action="store_true", help="SOURCE names Kafka servers")
    parser.add_argument("--once", action="store_true", help="take what is there and stop")
    parser.add_argument("--every", default="10 seconds", help="time between micro-batches")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("graphloom-ingest").getOrCreate()
    read = stream_kafka if args.kafka else stream_topic_log
    start_ingest(read(spark, args.source, TOPICS), args.stores_dir, args.once, args.every).awaitTermination()
    if args.once:
        ingest_report(spark, args.stores_dir).show(truncate=False)


if __name__ == "__main__":
    main()
