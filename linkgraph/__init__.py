"""Link analysis for wiki-scale page collections on Spark.

Reads XML dumps (as files or as ordered chunks) in parallel, extracts and
normalizes links between articles, builds the link graph, scores pages by damped
iteration over it, and writes the graph, its page count and ranked reports.
Edit streams keep a current-revision table and a live link graph up to date.
"""

__version__ = "0.1.0"
