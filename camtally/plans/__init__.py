"""Batch jobs, with one package per subject area.

In each package, the modules define DataFrame transformations, ``queries`` runs them on a folder of
tables, and ``sql`` provides the equivalent DuckDB SQL used as a reference in tests.
"""
