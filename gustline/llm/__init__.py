"""Operators that prepare text, vectors and URLs for language-model training.

Each module holds one operator with its general interface; ``queries`` applies
the operators to the corpus tables with production parameters.
"""
