"""parcelscope: last-mile delivery quality and cost analytics on Spark.

Every operator is a plain function from DataFrame to DataFrame built on Spark's
DataFrame and SQL APIs.  Sources read the raw delivery feed, operators compute the
network, segment, cost, experiment and risk figures, plans wire them into jobs that
take a tables folder, and streaming holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
