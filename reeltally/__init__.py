"""Movie catalog and rating analytics on Apache Spark."""
