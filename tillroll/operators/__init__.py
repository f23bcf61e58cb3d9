"""Generic DataFrame operators: latest row per key, upserts, distributions,
profiles, constraint checks and ranked top-k."""
