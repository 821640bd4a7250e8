"""Price history analytics: discounts, trends and cross-marketplace comparisons."""
