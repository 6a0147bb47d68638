"""Fitted models and projections.

Every pass over customer data is a Spark aggregation. Only summaries whose size is independent of
the customer count, such as a gradient or a plan transition matrix, are processed in NumPy.
"""
