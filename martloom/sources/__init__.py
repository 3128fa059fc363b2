"""Readers and writers for raw tables, files, APIs, databases, logs and the warehouse."""
