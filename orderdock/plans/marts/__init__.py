"""Facts, dimensions and revenue reports modelled from the loaded tables."""
