"""Traffic: page views and visitors."""
