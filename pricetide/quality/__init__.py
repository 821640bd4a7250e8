"""Data quality checks for the warehouse, and audits of scraper and consumer output."""
