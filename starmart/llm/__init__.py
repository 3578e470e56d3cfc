"""Jobs that turn crawled text into training data for language models.

Each module is one operator with its own interface; ``queries`` applies the
operators to whole tables of documents, pages, conversations and vectors.
"""
