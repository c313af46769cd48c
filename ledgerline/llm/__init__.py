"""Operators that turn raw text into training data: language ID, near-duplicate
grouping, benchmark decontamination, personal data and secret scans, licence
scans, token counts, language-model scores, vector search and packing."""
