"""DataFrame operators: transactions, customer documents and occupancy groups."""
