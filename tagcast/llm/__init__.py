"""Operators that prepare text for language-model training: filters, duplicates, tokens, shards."""
