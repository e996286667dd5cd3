"""Order analytics on Spark: strict snapshot loading, dimensional models of
orders and their JSON line items, weekly top-seller reporting, data-quality
checks and independent profiles, all as DataFrame jobs."""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
