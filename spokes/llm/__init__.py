"""Operators that prepare text for training language models.

Each module holds one operator over a table of texts and the query that applies
it to the ``documents`` or ``pages`` table of a folder.  Nothing else in the
library imports this subpackage.
"""
