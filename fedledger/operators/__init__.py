"""DataFrame operators: cleaning, encoding, ranking, sharding, rounds, models."""
