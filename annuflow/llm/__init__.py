"""Operators for preparing language-model training data from documents, web pages and embeddings."""
