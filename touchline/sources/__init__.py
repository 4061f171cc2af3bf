"""Table schemas, readers, cleaning rules and idempotent sinks."""
