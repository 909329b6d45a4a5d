"""Preparing text corpora for language-model training.

Each module holds one operator with its general interface and, at its end,
the job that applies it to the ``documents`` table. Operators read the id
and text columns they are given and ignore all others.
"""
