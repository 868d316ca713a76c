"""Relational operators for preparing, batching, training and scoring."""
