"""Sinks: Parquet and database tables with atomic writes, the outbox and the audit log."""
