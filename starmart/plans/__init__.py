"""The e-mail marketing warehouse: cleaning, dimensions, lookups, fact, reports and loads."""
