"""tickstream: market trade-feed analytics on Apache Spark.

The package turns an exchange's tagged JSON messages into trade rows, keeps
per-symbol minute and hour rollups and buy/sell quotes up to date in batch or
with Structured Streaming, and answers the service's questions over them.

Layout:

- ``schemas``: explicit Spark schemas for every table and message.
- ``session``: UTC session settings and the shared work folder.
- ``sources``: reading the message topic, frames and configuration tables,
  and writing the stored tables (keyed upserts, overwrites, quarantines).
- ``functions``: column-level helpers (JSON validity, time bounds, documents,
  size-checked broadcast).
- ``operators``: DataFrame-in, DataFrame-out transforms.
- ``plans``: the jobs that compose operators over a data folder.
- ``streaming``: Structured Streaming writers and the ingest entry point.
"""

__all__ = ["schemas", "session"]
