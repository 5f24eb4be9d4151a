"""Batch jobs that load the warehouse: normalisation, the star schema and incremental updates."""
