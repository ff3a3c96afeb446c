"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and shard it.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text`` (``url`` for the
URL filter), and handles edge cases the same way:

* Null text is treated as an empty string, and text length is unlimited.
* Rows with a null id are dropped.
* Rows are deduplicated by id, keeping the one with the lexicographically greatest text.
* Other columns are never read unless they are named in an argument. When an operator passes input
  columns through, result columns replace input columns of the same name.
* Empty input produces an empty result with the usual schema.
"""
