"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder.  Tasks work on whole Arrow columns of text with numpy
(see ``textcols``); Spark partitions, shuffles and joins the work.
"""
