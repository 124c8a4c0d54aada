"""clickstar: a PySpark engine that turns shop clickstream messages into a star schema.

Product-view events arrive as JSON payloads on a message topic (or as topic
exports and landed files).  clickstar decodes, validates and normalises them,
derives surrogate keys, builds product, store, user, device and date dimensions
plus a view fact table, loads them through JDBC or Parquet, and runs the
analytics a shop's data team needs on top: traffic, sessions, funnels,
data-quality audits, sketches, graph and learning jobs.

Everything is expressed with the DataFrame API so Catalyst and AQE plan it, and
the same transformations serve batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
