"""Operators that prepare a text corpus for training language models. Nothing else in the library needs them.

Documents are rows with an integer `doc_id` and a `text`. Operators read only the columns that they name, so
other columns never clash with theirs, and an empty table gives an empty result. Rows that share an id are taken as
copies of one document: if their texts differ after all, what is found in one may be reported for each.

Code that runs inside tasks travels to executors by value, so the package need not be installed there. Broadcasts
do not travel that way, and therefore hold plain arrays only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
