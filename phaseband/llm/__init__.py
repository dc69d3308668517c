"""Text corpus preparation for language-model training: archive, filter, deduplicate, mix and pack.

Nothing else in the library imports this package. Unless an operator says otherwise, *documents*
are rows with a bigint ``doc_id`` and a string ``text``. Null text is treated as empty, empty input
produces empty output, and extra columns never affect the result, regardless of their names.
"""
