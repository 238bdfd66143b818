"""Column expressions: text decoding, hashtag extraction, message formats."""
