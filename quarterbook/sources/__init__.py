"""Readers and writers for tables, ZIP archives, delimited text and the warehouse."""
