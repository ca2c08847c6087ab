"""Risk analytics: fake order detection and a combined alert feed from all monitors."""
