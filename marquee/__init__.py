"""marquee: batch and streaming analytics over landed movie-rating files on Spark.

The package turns raw ``::``-delimited rating, catalogue and user lines into
typed tables, summarises and ranks them, moves tables between CSV, JSON and
Parquet, and keeps summaries current as new files land. Every job is a Spark
DataFrame plan; the caller owns the ``SparkSession``.
"""

__version__ = "0.1.0"
