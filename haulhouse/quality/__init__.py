"""Data quality checks and profiling that report data issues and their impact on the loads."""
