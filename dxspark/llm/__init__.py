"""Operators that turn a document table into training data, and the jobs that run them."""
