"""Preparing text corpora for language-model training: scoring, deduplication,
mixing, tokenization, personal data, language identification and chat data."""
