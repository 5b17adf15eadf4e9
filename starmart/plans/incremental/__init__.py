"""Incremental loads that update stored tables from a new export.

Each step writes to a draft, so multiple steps can be published atomically. A run that stops before
publishing leaves the published tables unchanged.
"""
