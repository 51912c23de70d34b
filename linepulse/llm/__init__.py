"""Text corpus preprocessing for language model training.

Every operator takes *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Both columns may
contain nulls or duplicates, and null text is treated as empty. Additional columns may have any name: reports omit
them, and filters pass them through unchanged.
"""
