"""tillroll: retail sales analytics on Apache Spark.

The library turns raw retail feeds (order lines, customers, products, stores,
exchange rates and a data dictionary, plus inbound customer CSV files) into a
clean star schema and the reports, profiles and distributions built on it.
Every job is a lazy DataFrame plan, so Catalyst prunes columns, pushes filters
into the Parquet scans and picks join strategies from real table sizes.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
