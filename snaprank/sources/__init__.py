"""Sources and sinks: declared schemas, table readers, ingest and log storage."""
