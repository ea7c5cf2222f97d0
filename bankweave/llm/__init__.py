"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty, and invalid UTF-8
bytes are decoded as U+FFFD. Nothing else in the library depends on this package.
"""

from bankweave.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
