"""Producer side: websocket frames to tagged envelopes.

Each connection's frames are tagged with the connection and published as
``{"tag": tag, "data": frame}`` when the frame is one JSON text; other frames
(heartbeats, empty text, truncated JSON) are quarantined with a reason.  The
frame's own text becomes part of the envelope, so its value is published
unchanged, whatever its JSON type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.json import envelope_json, is_blank, is_json_text


def frame_reason(frames: DataFrame) -> DataFrame:
    """Adds ``reason``: 'null', 'empty' (white space only), 'not_json', or NULL for a valid frame."""
    frame = F.col("frame")
    reason = (
        F.when(frame.isNull(), F.lit("null"))
        .when(is_blank(frame), F.lit("empty"))
        .when(~is_json_text(frame), F.lit("not_json"))
    )
    return frames.withColumn("reason", reason)


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames that are never published, with their reason; repeated rows stay."""
    return frame_reason(frames).where(F.col("reason").isNotNull()).select(
        "frame_id", "tag", "received_at", "reason"
    )


def frames_to_envelopes(frames: DataFrame) -> DataFrame:
    """(tag, received_at, value) per valid frame, value the envelope's JSON text; duplicates kept."""
    valid = frame_reason(frames).where(F.col("reason").isNull())
    return valid.select("tag", "received_at", envelope_json(F.col("tag"), F.col("frame")).alias("value"))


def merge_feeds(feeds: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Tag each connection's frames and merge them into one feed, keeping duplicates.

    ``feeds`` pairs a tag with a DataFrame of (received_at, frame).
    """
    tagged = [df.select(F.lit(tag).alias("tag"), "received_at", "frame") for tag, df in feeds]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
