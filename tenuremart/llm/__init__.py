"""Text corpus preprocessing for LLM training. Nothing else in the library imports this package.

Document operators take a DataFrame with `doc_id` and `text` and return every input row with result
columns added. Other columns pass through unless a result column of the same name overwrites them.
An empty input produces an empty result with the usual schema.
"""
