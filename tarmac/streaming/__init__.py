"""Structured Streaming ingestion of delay reports."""
