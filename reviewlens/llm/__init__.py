"""Jobs that turn a raw text corpus into training data for language models.

They read a ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``) or a ``pages`` table
(``page_id``, ``url``). Nothing else in the library depends on this package.
"""
