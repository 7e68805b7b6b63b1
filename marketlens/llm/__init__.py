"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing, tokenization and sharding.

All operators in this package follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Unrelated columns do not affect an operator. When an operator adds columns to its input, they overwrite any
  existing columns with the same name.
- Random choices are determined by a seed and the data, so reruns and task retries produce the same results.
- Intermediate tables are written to the shared directory set in ``spark.checkpoint.dir``.

Each operator documents how it handles null IDs, ties and duplicate rows.
"""
