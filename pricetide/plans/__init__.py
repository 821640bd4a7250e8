"""Multi-step jobs: warehouse builds, the end-to-end pipeline from searches to deals, and data exchange."""
