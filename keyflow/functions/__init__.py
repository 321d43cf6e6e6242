"""Column expressions: wire codecs, tokenizers and strict JSON decoding."""
