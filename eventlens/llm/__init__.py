"""Training-data operators: cleaning, deduplicating, scoring and packing text for language models.

Every operator takes and returns DataFrames and works on whole texts. Each module holds one
operator and the named job that applies it to the tables of a data folder. Nothing else in the
library imports this subpackage.
"""
