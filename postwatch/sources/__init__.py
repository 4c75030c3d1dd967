"""Readers and writers: landed tables, the message log, CSV and text archives."""
