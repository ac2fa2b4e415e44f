"""Catalogue and software-delivery analytics on Apache Spark.

Each domain package contains DataFrame transformations and a ``jobs`` module that reads the input tables from a
folder, applies the transformations and persists results where needed.
"""
