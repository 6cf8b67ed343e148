"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this subpackage.
"""

from mixledger.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
