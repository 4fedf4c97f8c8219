"""Generic DataFrame operators: cleaning, joins, profiling, latest-per-key and ordered neighbours."""
