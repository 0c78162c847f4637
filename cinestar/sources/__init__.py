"""Readers for the raw input tables, zipped CSV deliveries and warehouse layers."""
