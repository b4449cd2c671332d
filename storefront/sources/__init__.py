"""Table readers, stream sources and idempotent sinks."""
