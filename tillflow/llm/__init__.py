"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables. Documents are rows with an id and a text column;
operators select those columns first, so other columns never matter.
"""
