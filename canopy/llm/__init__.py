"""Preparing text corpora for language-model training: filters, deduplication,
decontamination, formatting, packing and archive access as Spark jobs."""
