"""Decant: raw, curated and business layers for coffee sales and bank card clients, on PySpark."""

__version__ = "0.1.0"
