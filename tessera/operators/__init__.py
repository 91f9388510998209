"""Generic relational operators: projections, joins, pivots, aggregates, rules, geometry."""
