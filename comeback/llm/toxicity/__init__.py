"""Toxic passage detection and document-level toxicity scoring."""
