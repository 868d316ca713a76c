"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``queries`` holds the
ready jobs of ``(spark, folder)`` that apply them to whole tables.
"""
