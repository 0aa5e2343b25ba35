"""Customer identity resolution and lineage, beyond the load's exact match on name and email."""
