"""The star schema: staging, dimensions, price facts, and the reports and summaries built on them."""
