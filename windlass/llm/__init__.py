"""Operators that prepare text corpora for training language models. See this package's README.md."""
