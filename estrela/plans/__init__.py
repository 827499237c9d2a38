"""Table builders: dimensions, facts, marts, data-quality reports and the end-to-end load."""
