"""Column-level business rules, implemented as native Column expressions without UDFs."""
