"""Input sources: record type definitions and readers for tables, fetch logs, dumps and id lists."""
