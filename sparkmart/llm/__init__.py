"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame and the names of its id and text columns. Unless its docstring
says otherwise:

- Null text is treated as empty. Text is never truncated.
- Ids may be null or duplicated. Rows with the same id and text get the same result.
- Other columns are never read, so their names and values do not affect processing.
- Empty input yields an empty result with the usual schema.
"""
