"""basketflow: customer analytics on Spark for a drinks-and-bakery chain.

Purchase lines and app-store reviews go in; churn flags, recommendations,
segments, next-purchase forecasts, review sentiment, topics and monthly
report tables come out.  Every job is a DataFrame plan that Spark can
distribute: operators take and return DataFrames, and the ``plans``
package wires them to tables read from a data folder.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
