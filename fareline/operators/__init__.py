"""DataFrame-to-DataFrame operators: cleaning rules, reports and outliers."""
