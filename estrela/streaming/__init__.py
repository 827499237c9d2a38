"""The streaming claims fact, kept in Spark's state store."""
