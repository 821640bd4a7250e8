"""Streaming jobs that read the topic: the consumer, alerts and incrementally updated tables."""
