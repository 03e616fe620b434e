"""Generic DataFrame operators: top-1 per group, gap-free numbering, profiling, graphs."""
