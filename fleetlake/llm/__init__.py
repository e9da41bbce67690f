"""Preparation of text corpora for language-model training: packing, near-duplicate removal,
license scans, page text, decontamination, quality, language, URL, toxicity and privacy filters."""
