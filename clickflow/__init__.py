"""clickflow: clickstream funnel analytics on Apache Spark.

The package reads nested web events, flattens their key/value parameters,
rolls them up into sessions and answers weekly questions about revenue,
funnel reach and conversion, plus data-quality, path, traffic and
streaming jobs over the same events. Every operator is a DataFrame
transformation built from Spark's own functions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
