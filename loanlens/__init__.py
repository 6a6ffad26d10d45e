"""Loan-portfolio analytics on Spark.

The package cleans lender statements of loans, keys and de-duplicates them,
computes portfolio reports, lays tables out in partitions and buckets, applies
row changes and counts streamed records in time windows.  Every step is a
DataFrame transformation, so Catalyst plans it and the work spreads over the
cluster; reading and writing sit at the edges.
"""

__all__ = ["schema"]
