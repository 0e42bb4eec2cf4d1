"""Text corpus preprocessing for language model training.

| Module | What it does |
| --- | --- |
| ``exact_dedup`` | Finds exact duplicate texts |
| ``line_dedup`` | Removes lines repeated across many documents |
| ``minhash`` | Finds near-duplicate texts by word n-gram overlap |
| ``embedding_dedup`` | Finds near-duplicate embeddings by cosine similarity |
| ``quality``, ``toxicity`` | Train on labelled texts and score the rest |
| ``pii``, ``secret_scan`` | Detect personal data and credentials |
| ``mixing`` | Samples from sources according to given weights |
| ``bpe`` | Encodes text to token ids and decodes them back |

A corpus is a DataFrame with a bigint ``doc_id`` and a string ``text``. All operators follow these rules:

* Null text is treated as an empty string, and long text is never truncated.
* Reports have one row per input row, so an empty corpus produces an empty report. Null and duplicate
  ids are allowed; each operator documents how it handles them.
* Extra columns never affect the result, regardless of their names.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
