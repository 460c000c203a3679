"""shoptrail: purchase-event analytics on Spark.

Purchase events arrive as comma-separated text lines. The package lands them
by event day, checks their quality, resolves each buyer's IPv4 address to a
country through CIDR blocks, and computes category, product and country
reports that can be stored as tables and exported over JDBC. Everything is a
DataFrame operation, so batch jobs and Structured Streaming share one code path.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
