"""Ingestion: load events into typed tables and publish them to the message queue."""
