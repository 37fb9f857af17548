"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and long text is not truncated.
- Each input row produces its own result, so duplicates are preserved and ``doc_id`` may be null.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
