SELECT movie_id, list_rank, neighbor_id, n_common, correlation, similarity FROM pearson_neighbors
