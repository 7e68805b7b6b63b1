"""Statistical studies of growth, baskets, revenue concentration, freight, approval time and punctuality."""
