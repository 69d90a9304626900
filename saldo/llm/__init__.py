"""Operators for text corpora: fingerprints, duplicates, language, quality, secrets,
token counts, language-model scores and packing. Each takes a table of documents
(doc_id, text) and runs as a Spark job over whole texts."""
