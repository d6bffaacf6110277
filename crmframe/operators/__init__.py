"""Reusable DataFrame operators: extraction, nested records, versions, lookups,
catalog labels, hierarchies, components, sketches, matching and state tables."""
