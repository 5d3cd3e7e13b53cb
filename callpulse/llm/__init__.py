"""Operators that prepare training text for language models: quality, duplicates, mixing, sharding."""
