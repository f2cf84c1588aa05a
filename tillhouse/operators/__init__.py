"""DataFrame building blocks: cleaning, deduplication, surrogate keys, constraints and skew-resistant windows."""
