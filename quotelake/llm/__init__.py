"""Preparing text corpora for training: sharding, fingerprints, duplicate
removal, quality and toxicity scores, decontamination, page text extraction,
tokenization and web archives, all as DataFrame operators."""
