"""Structured Streaming jobs over landing folders of netting and order reports."""
