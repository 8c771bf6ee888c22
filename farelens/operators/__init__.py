"""DataFrame operators: relational reshaping, joins, profiling and quantiles."""
