"""Prepare text corpora for training language models: filter, deduplicate, redact, tokenize and pack.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and handle edge
cases consistently:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Rows with a null ``doc_id`` cannot be referenced and are dropped.
* Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
* Other columns are ignored, regardless of name. Those listed in ``carry`` are passed through in
  the ``carried`` struct to avoid name collisions with output columns.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor reruns only its
own tasks. Nothing else in the library depends on this package.
"""
