"""DataFrame-to-DataFrame operators: parsing, stop words, counts, joins, scores, ranks."""
