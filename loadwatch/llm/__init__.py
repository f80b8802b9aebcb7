"""Corpus preparation for language-model training: deduplication, scoring,
decontamination, mixing, search and chat formatting, as Spark jobs.

Nothing else in the library depends on this subpackage."""
