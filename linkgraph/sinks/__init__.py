"""Writers of line-text graphs, counts, rank states and reports."""
