"""DataFrame-to-DataFrame operators: cleaning, features, form, scoring,
ranking and the pace model."""
