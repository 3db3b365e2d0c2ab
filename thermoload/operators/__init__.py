"""DataFrame-to-DataFrame operators: joins, aggregation, windows, curves."""
