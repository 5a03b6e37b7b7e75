"""Text preprocessing for LLM training: filtering, deduplication, formatting, tokenization and packing.

Spark handles partitioning, joins and shuffles; within each task, text is processed in batches with numpy.
Each operator reads only the columns it specifies, so other input columns can have any name.
Nothing else in the library depends on this subpackage.
"""
