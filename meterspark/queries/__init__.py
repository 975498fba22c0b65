"""Self-contained jobs that take a SparkSession and a directory of raw tables and return a DataFrame.

Each query runs all of its upstream steps with the default settings, and any writes go to a
temporary store. To persist tables and models between runs, use :mod:`meterspark.plans` and
:mod:`meterspark.streaming` with your own store.

Each ``<family>_sql`` module is an independent DuckDB SQL reference implementation of that query
family. The tests compare its results with the Spark results.
"""
