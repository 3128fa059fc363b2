"""Streaming queries that incrementally update warehouse tables.

Corrections can arrive arbitrarily late, so the streams use no watermarks and never drop late data.
State is stored in warehouse tables rather than in executor memory.
"""
