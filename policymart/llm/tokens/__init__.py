"""Text tokenization, token storage and training sequence packing."""
