"""Readers for the input tables, and storage for tables, CSV files and models."""
