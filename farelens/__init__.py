"""farelens: ride-fare analytics on Spark.

Reads geotagged posts and fare quotes, archives merged records, clusters
post locations into areas with k-means, names the areas after nearby roads
and reports fares and surges by product, area and hour. Every operator takes
and returns DataFrames, so batch jobs and Structured Streaming share code.
"""

__version__ = "0.1.0"
