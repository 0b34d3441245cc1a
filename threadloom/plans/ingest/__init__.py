"""Ingest fetch logs and dumps into the stores, publish the stores, and audit the pipeline."""
