"""DataFrame operators: typing, joins, pricing, valuation, aggregation and checks."""
