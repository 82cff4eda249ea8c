"""txnscore: card-fraud feature, training and scoring jobs on Apache Spark.

The package keeps a keyed feature table current from batch and stream input,
builds training sets by key and point-in-time lookups, trains and evaluates
boosted-tree classifiers with MLlib, and scores transactions by key through
DataFrames, Structured Streaming or a SQL function.
"""

__version__ = "0.1.0"
