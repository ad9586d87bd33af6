"""Named jobs over landed queue traffic, each a function of (spark, table folder)."""
