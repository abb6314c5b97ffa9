"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- rows are identified by the composite key (`doc_id`, `text`), so null and duplicate ids are safe, and
  rows with the same key get the same results;
- other columns pass through, except that an output column replaces an input column of the same name;
- empty input produces an empty result with the usual schema.
"""

from flatledger.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
