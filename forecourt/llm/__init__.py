"""Operators that prepare text for language-model training.

Each module holds one operator over tables of documents; ``queries`` binds them
to a stored export.  Texts are handled as UTF-8 bytes, and words are runs of
bytes other than ASCII white space.
"""
