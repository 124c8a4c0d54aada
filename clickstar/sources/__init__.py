"""Sources and sinks: topics (Kafka or record-shaped files), landed files, JDBC, Parquet."""
