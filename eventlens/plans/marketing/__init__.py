"""App marketing analytics: performance by marketing channel."""
