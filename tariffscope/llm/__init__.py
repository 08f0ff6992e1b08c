"""Operators that prepare text for language-model training: deduplication,
quality filtering, extraction, mixing, chat formatting and packing."""
