"""Text preprocessing for language model training: filtering, deduplication, mixing and export.

Operators take documents with `doc_id` and `text` columns. They work on a projection of these two
columns, so other input columns cannot collide with internal ones. Output columns overwrite input
columns of the same name. Empty input produces an empty result with the usual schema.
"""
