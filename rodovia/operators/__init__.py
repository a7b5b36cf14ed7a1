"""DataFrame operators: deduplication with audits, shaping, JSON answer decoding, join helpers."""
