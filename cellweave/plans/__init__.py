"""Query plan helpers that operators share to balance partitions and tolerate executor loss."""
