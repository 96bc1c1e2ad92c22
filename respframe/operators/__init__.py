"""DataFrame-to-DataFrame operators: ordering, splitting, sharding, batching, encoding and preprocessing."""
