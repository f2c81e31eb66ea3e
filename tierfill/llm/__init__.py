"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. A corpus has the columns ``doc_id`` and ``text``. Null
text is treated as empty. IDs may be null or duplicated, and every input row is a separate document.
Other columns may have any name; when an operator passes them through, an output column overwrites
any input column with the same name.
"""
