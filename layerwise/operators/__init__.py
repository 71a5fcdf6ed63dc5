"""Table operators: incremental loads, cleaning, reshaping, windows,
data-quality checks, calendar generators and spatial joins."""
