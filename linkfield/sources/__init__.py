"""Readers and parsers that turn tables and raw text into typed rows."""
