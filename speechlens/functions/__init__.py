"""Column expressions: years, periods, sitting days, tokens, n-grams, accent folding, sentences."""
