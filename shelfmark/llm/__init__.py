"""Text preprocessing for language-model training. Nothing else in the library depends on it.

Documents are rows with an integer `doc_id` and a `text`. All operators follow these rules:

- Null text is treated as empty, and texts are never truncated.
- Null ids, duplicate ids and duplicate rows are allowed. Each input row gets its own output row.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. When they are passed through, an output column overwrites
  any input column of the same name.
"""

from shelfmark.shipping import register_module_by_value

register_module_by_value(__name__)
