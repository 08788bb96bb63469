"""Producer jobs over logged websocket frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream import schemas
from tickstream.operators import envelope, frames
from tickstream.session import use_utc, work_dir
from tickstream.sources import store, stream, tables
from tickstream.streaming.jobs import AVAILABLE_NOW, await_all


def publish_envelopes(spark: SparkSession, frame_rows: DataFrame, topic_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Publishes valid frames as envelopes to a topic folder through the exactly-once file sink."""
    return (
        frames.frames_to_envelopes(frame_rows)
        .writeStream.queryName(f"publish_envelopes_{topic_dir.rstrip('/').rsplit('/', 2)[-2]}")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", topic_dir)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def frames_to_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Reads all connections' frames as one stream, drops non-JSON frames and publishes envelopes.

    Returns the published topic folder's rows; duplicates are kept.
    """
    use_utc(spark)
    root = root or work_dir(spark, "frames_to_feed")
    topic = f"{root}/topic"
    source = stream.frame_stream(spark, tables.table_path(data_dir, tables.SOCKET_FRAMES))
    query = publish_envelopes(spark, source, topic, f"{root}/_checkpoints/topic")
    await_all(spark, [query])
    return spark.read.schema(schemas.PUBLISHED_ENVELOPE).parquet(topic)


def merge_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes all connections' frames to one topic and reads them back as trades that name their connection."""
    topic = frames_to_feed(spark, data_dir)
    return envelope.extract_trades(topic, keep_source=True).drop("channel")


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine of frames that are never published, with reasons, and returns it."""
    use_utc(spark)
    path = f"{work_dir(spark, 'frame_rejects')}/quarantine"
    store.write_quarantine(frames.frame_rejects(tables.socket_frames(spark, data_dir)), path)
    return spark.read.parquet(path)
