"""Warehouse models, from staging to marts.

A model is a function that takes DataFrames and returns a DataFrame. The function name is the table name, and its
parameters name the upstream sources and models, so a ``Warehouse`` can resolve its dependencies. Two parameters are
special: ``params`` receives the run's ``Params`` and ``skew`` receives its ``SourceSkew``.
"""
