{{zip_centroids}}
