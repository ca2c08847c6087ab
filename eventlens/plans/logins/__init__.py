"""Logins: brute-force attack detection."""
