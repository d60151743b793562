"""DataFrame operators: relational helpers, ordering, graph, statistics and models."""
