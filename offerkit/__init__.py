"""Spark jobs that turn scraped laptop offers from several shops into one clean table."""
