"""DataFrame operators: flatten, conform, enrich, pairs, groups, graph, sketches."""
