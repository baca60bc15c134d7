"""Readers and writers: landed tables, raw count files, stage tables and reports."""
