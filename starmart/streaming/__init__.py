"""Structured Streaming jobs that incrementally update warehouse tables as requests arrive.

Requests can arrive months late and must still be counted, so no job sets a watermark.
"""
