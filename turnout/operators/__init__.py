"""Core analyses, written as DataFrame transformations independent of storage location."""
