"""Preparation of text, pages and vectors for training language models, as Spark jobs."""
