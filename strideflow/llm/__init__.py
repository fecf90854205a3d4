"""Training-data operators: cleaning, filtering, de-duplicating, scoring and mixing text.

Each module holds one operator with its own interface; ``jobs`` applies them to the
tables of a data folder.
"""
