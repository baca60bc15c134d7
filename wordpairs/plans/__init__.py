"""Whole queries: the one-plan report, the four-stage file run and the Parquet ingest."""
