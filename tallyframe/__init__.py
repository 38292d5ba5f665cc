"""tallyframe: batch and streaming analytics jobs built from Spark DataFrame operators.

The library covers text statistics (word counts, lexicon sentiment, word pairs,
inverted indexes), web-log reports, rating totals and item similarity,
advertising reports, cleaning of delimited and XML records, PageRank and sparse
matrix products, and k-means clustering of geographic points.

Operators take and return DataFrames and use built-in Spark expressions, so
Catalyst prunes columns, pushes filters, aggregates partially before every
shuffle and keeps the work inside whole-stage code generation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
