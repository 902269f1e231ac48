"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and the job that
applies it to the ``documents`` table.  Nothing else in the library imports
this package.
"""
