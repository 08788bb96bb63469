"""Operators for building language-model training data from text tables.

Each module holds one operator with its own general interface and the job that
applies it to a data folder.  Nothing outside this subpackage imports it.
"""
