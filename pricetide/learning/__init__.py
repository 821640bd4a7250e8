"""Lightweight models trained on price history. All are deterministic and independent of partitioning."""
