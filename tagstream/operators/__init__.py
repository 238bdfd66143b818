"""DataFrame -> DataFrame transforms: batching, hashtags, totals, audits, sketches."""
