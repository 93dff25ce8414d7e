"""Structured Streaming loads over landed price files."""
