"""Operators for preparing large text corpora: scoring, searching, joining, cleaning, sharding and packing documents.

Each module holds one operator with its own interface; ``jobs`` applies them to the tables of a data folder.
"""
