"""shelfspark: a Spark-native engine for a book-swap catalogue.

It turns stored shop pages and scraper records into a validated, keyed
``books`` table, keeps that table current from a captured change log,
moves it through raw, processed and curated lake zones, and publishes
rankings and reports. Every job is a DataFrame plan on built-in Spark.
"""

__all__ = ["session"]
