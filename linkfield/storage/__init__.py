"""Sinks, scratch tables and incrementally loaded tables."""
