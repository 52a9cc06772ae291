"""Tokenization: text encoding and decoding, compressed token id files and sequence packing."""
