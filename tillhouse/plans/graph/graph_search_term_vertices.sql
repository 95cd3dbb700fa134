SELECT DISTINCT term FROM ({{graph_searched_edges}})
