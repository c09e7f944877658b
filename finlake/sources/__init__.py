"""Reading finance extracts, CSV ingest and table sinks."""
