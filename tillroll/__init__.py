"""tillroll: a Spark-native retail sales warehouse.

Daily sales files arrive as raw text lines. tillroll validates them, lands the
admitted sales in a typed stage table, normalizes them into entities, links
and a margin dictionary with history, publishes a star schema with a
holiday-aware calendar, and answers the sales dashboards' questions (counts,
average ticket, revenue, cost and profit by day, branch, customer segment,
product category, payment method and rating).

Everything is expressed with DataFrames and Spark SQL functions so that
Catalyst plans the scans, joins and aggregations; there are no Python UDFs in
the hot path.
"""

__version__ = "0.1.0"
