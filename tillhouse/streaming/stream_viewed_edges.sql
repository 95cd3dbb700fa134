{{graph_viewed_edges}}
