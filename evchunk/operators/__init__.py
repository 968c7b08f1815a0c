"""DataFrame-to-DataFrame operators: chunking, layouts, schema, histograms, reports."""
