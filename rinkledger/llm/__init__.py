"""Operators that prepare a text corpus for training a language model.

They take DataFrames with a `doc_id` and a `text` column (pages: `page_id`, `url` and `html`) and ignore any other
column. Nothing else in the library imports this package. `python -m rinkledger.llm --help` lists its jobs.
"""
