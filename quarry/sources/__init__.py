"""Readers and writers: declared table schemas, delimited text, JSON payloads,
catalog tables and JDBC."""
