"""Sentiment analytics for star-rated product reviews, on Spark.

Reads review dumps, cleans, deduplicates, labels, balances and splits them
repeatably, turns text into hashed or vocabulary TF-IDF features, trains and
tunes classifiers with ``pyspark.ml`` and reports metrics, confusion
matrices, term importances and class similarities as DataFrames.
"""

__version__ = "0.1.0"
