"""Text preprocessing for LLM training: filtering, deduplication, tokenisation and packing."""
