"""Session reports, standings and the documents published from them."""
