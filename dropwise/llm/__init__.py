"""Preparing text corpora for language-model training: sharding, licence
scans, chat formatting, quality rules, near-duplicate and repeated-passage
removal, benchmark decontamination, token counts, packing and token files."""
