"""Jobs that populate and maintain the warehouse: loads, deletions, summaries and daily KPIs."""
