"""Preparation of training text: extraction, archives, filters, de-duplication, scoring and mixing."""
