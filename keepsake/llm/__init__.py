"""Operators that prepare training text: duplicates, tokens, quality, toxicity, packing and sharding.

Every operator takes and returns DataFrames and treats whole tables and whole texts.
``queries`` holds the ready-made jobs over a folder of tables.
"""
