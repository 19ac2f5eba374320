"""Scans of the crawl tables, batch and streaming, with declared schemas."""
