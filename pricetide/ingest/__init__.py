"""Ingestion: publish search responses as messages, parse them into typed rows and track batch completion."""
