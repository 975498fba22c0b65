"""Batch jobs that run operators and models on the input tables and write the results to a store."""
