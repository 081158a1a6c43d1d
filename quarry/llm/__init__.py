"""Operators that prepare training text: filters, classifiers, de-duplication, mixing, search and tokens."""
