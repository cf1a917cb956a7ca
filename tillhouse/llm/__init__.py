"""Operators that turn a table of raw documents into training data for language models.

They take a DataFrame with an integer `doc_id` and a string `text` column; some also read `lang` or `source`. Nothing
else in the library depends on this package.
"""
