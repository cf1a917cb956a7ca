"""Product affinity analysis: co-purchased pairs, frequent itemsets, product groups and centrality."""
