"""Readers and writers: raw 2-gram line corpora, typed pair tables, stop lists,
saved job stages, the text report and text-to-pair adapters."""
