"""Operators that prepare text corpora for language-model training: quality scoring, de-duplication,
decontamination, packing, sharding and chat formatting. Nothing outside this package imports it."""
