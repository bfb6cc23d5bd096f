"""Operators for preparing language-model training data: near-duplicate search,
line deduplication, tokenization, quality scoring, chat formatting and packing."""
