"""Readers for typed logs, raw log lines and the message queue."""
