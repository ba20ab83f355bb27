"""Readers for recordings, raw corpora, model weights and stored embeddings."""
