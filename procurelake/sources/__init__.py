"""Feed schemas, feed readers and sinks (Parquet publication, catalog tables,
CSV exports)."""
