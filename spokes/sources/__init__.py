"""Readers for raw inputs: landed tables, listing pages, zip archives, feed documents, queue messages."""
