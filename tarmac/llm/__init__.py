"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents, web pages or
conversations: duplicate removal, filtering, labelling, formatting and mixing.
Nothing else in the library depends on this subpackage.
"""
