"""DataFrame-to-DataFrame transformations: extraction, ledgers, the star schema, checks and analyses."""
