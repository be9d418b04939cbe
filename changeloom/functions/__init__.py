"""Column-level building blocks: envelope decoding and encoding, value coercions."""
