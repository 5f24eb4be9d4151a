"""Schema definitions, source tables and storage for job output."""
