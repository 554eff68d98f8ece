"""Column expressions: the conversion rules of the feed, as Spark columns and as Spark SQL text."""
