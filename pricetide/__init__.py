"""Marketplace price tracking on Spark: turns search results into deal alerts and dashboards."""
