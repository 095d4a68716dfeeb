"""Building and land-registry analytics on Apache Spark."""
