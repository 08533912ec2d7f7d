"""DataFrame-to-DataFrame operators: cleaning, aggregation, history and reports."""
