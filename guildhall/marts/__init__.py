"""The monthly reports and sales summaries derived from the warehouse."""
