"""A trucking company's data warehouse on Spark: normalisation, star schema, reports and fleet analytics."""
