"""Business reports on sales, customers, sellers, deliveries, products and payments."""
