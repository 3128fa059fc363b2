"""Martloom: extract, load, model, test and report on a commerce, weather and transit warehouse."""

__version__ = "0.1.0"
