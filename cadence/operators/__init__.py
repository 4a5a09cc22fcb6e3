"""DataFrame operators: decoding, history, lookups and joins, loads."""
