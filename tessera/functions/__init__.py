"""Column expressions: word rules, number decoding, topic patterns and request parsing."""
