"""Relational building blocks: filters, usage sums, joins, pricing, ids and checks."""
