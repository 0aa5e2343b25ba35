"""Data quality checks for deliveries, the warehouse and the reports. They never modify the data they check."""
