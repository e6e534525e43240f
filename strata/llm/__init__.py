"""Operators for preparing language-model training text.

Every module holds one operator with its own interface; ``queries`` applies each of them to the
tables of a folder. Nothing else in the library imports this package.

Word rules used throughout (both are defined on ASCII only, so they can be applied to UTF-8 bytes):

* *terms*: runs of letters a-z, digits and any character beyond ASCII, after lower-casing A-Z;
* *tokens*: runs of anything but space, tab and line breaks.
"""
