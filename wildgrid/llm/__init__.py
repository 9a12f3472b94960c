"""Text corpus preprocessing for language-model training.

Each module implements one operator on a table of documents (``doc_id``, ``text``) or web pages
(``page_id``, ``url``, ``html``); ``queries`` applies them to stored tables. Extra input columns
do not affect an operator, and any that share a name with an output column are overwritten.
"""
