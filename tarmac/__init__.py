"""tarmac: a dimensional warehouse and analytics library for monthly airport traffic, on Spark.

The library loads raw passenger and landing feeds, builds conformed dimensions, monthly facts and
aggregate marts, maintains slowly changing dimensions, moves rows through a JSON document form and
computes traffic analytics (rankings, growth, shares, seasonality, passengers per landing).

Every job is a DataFrame plan: no rows are pulled to the driver and no Python runs per row.
"""

__version__ = "0.1.0"
