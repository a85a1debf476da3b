"""Operators that turn a raw document corpus into training data.

Each module holds one operator with its own general interface, and the job that
applies it to a folder of tables.  Nothing else in the library imports this
subpackage.
"""
