"""Building language-model training data from crawled text, pages and embeddings.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder.
"""
