"""DataFrame-to-DataFrame operators over ratings, catalogues and timings."""
