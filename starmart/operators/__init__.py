"""Generic DataFrame operators: star building, joins, counts, ordering, profiling,
data quality and status-log operators."""
