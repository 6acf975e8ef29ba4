"""DataFrame-to-DataFrame operators: reports, tags, geo, graph, profiles."""
