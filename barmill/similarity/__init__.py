"""Fund similarity analysis: correlated peers, co-movement groups, clusters and the common market factor."""
