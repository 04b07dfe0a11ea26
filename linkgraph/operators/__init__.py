"""Table-level operators: wikitext extraction, graph, ranking, reports and edits."""
