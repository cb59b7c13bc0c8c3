"""Operators that turn a raw text corpus into training data for a language model.

Each operator has its own module and works on any DataFrame. `queries` applies them to the corpus tables.
Unless documented otherwise, an operator returns one row per input row and preserves all input columns, except that
an output column overwrites an input column of the same name.
"""
