"""Machine learning models fitted on the marts. Each is trained with Spark aggregations and stored as plain tables."""
