"""Predict an order's purchase-to-delivery time in days, at the time of dispatch."""
