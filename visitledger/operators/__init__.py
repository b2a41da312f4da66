"""DataFrame-to-DataFrame operators: cleaning, filters, dedup, enrichment, reports, store merge."""
