"""Sources and sinks: declared-schema scans, ingestion with quarantine, and
append-only tables that never take a key twice."""
