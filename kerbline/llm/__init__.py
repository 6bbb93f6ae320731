"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Its operators handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Reporting operators read only the columns they reference. Filtering operators pass all input
  columns through unchanged, so input column names cannot collide with internal ones.

See each operator's docstring for how it handles ties, duplicate rows and other nulls.
"""
