"""tillwise: retail invoice analytics on Spark.

The library turns raw invoice lines into clean sales data, customer
features, market baskets, classifier scores and customer segments.
Every operator takes and returns DataFrames; jobs in ``tillwise.plans``
read tables from a folder and chain the operators.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
