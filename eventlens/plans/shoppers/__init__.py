"""Shopper analytics: sessions, purchase funnels and preferences."""
