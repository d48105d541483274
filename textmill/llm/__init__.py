"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface;
``textmill.llm.queries`` applies them to the tables of a data folder.
"""

from textmill.session import ship_by_value

ship_by_value(__name__)
