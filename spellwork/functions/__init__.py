"""Native Spark column expressions for dates, numbers, recoding and delimited text."""
