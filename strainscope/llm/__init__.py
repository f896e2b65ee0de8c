"""Jobs that turn raw documents into training data for language models.

They filter, deduplicate, mix, pack, shard and archive a corpus, and search its embeddings. This
subpackage uses the library's shared utilities, but no other part of the library depends on it.
"""
