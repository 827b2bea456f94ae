"""Operators that prepare text and vectors for training language models.

Each operator works on plain DataFrames and keeps every row it is given unless removing rows is
its purpose. Python workers must be able to import ``staylens`` (install it on the executors or
ship it with ``--py-files``).
"""
