"""Semantic layer: shared measure and dimension definitions, and the dashboard queries built on them."""
