"""Training-corpus preparation: quality, personal data, duplicates, mixing, sharding, web captures."""
