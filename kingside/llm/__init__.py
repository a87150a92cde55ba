"""Training-data operators: cleaning, de-duplicating, scoring and tokenising text corpora.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a folder.
"""
