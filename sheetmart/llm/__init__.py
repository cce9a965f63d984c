"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and texts of any length are processed without truncation;
- rows with a null id are dropped, since results cannot reference them;
- rows with the same id are treated as duplicates of one document;
- empty input produces empty output;
- other columns are ignored or passed through, regardless of name.
"""

import sys

from sheetmart.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
