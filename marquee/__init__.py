"""marquee: ratings analytics on Spark.

Reads a movie catalogue and a ratings table (as DataFrames, Parquet tables or
delivered CSV files), validates both while accounting for every rejected row,
profiles and ranks them, and publishes deterministic top-N results.  Every
operator is a function from DataFrames to DataFrames built from native Spark
expressions, so Catalyst plans a whole job at once.
"""

__version__ = "0.1.0"
