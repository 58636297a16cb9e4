"""Text corpus preparation for language model training. The rest of the library does not depend on this package.

``warc``             writing web archives, and recovering records from corrupt ones
``toxicity``         toxicity scores and evidence from the nearest labelled examples
``pseudonyms``       keyed, format-preserving pseudonymization of personal data
``secret_scan``      credential detection using rules and character-level Markov models
``fuzzy_lines``      fuzzy line deduplication
``near_duplicates``  near-duplicate document clustering by word shingles
``embedding_dedup``  near-duplicate vector clustering by cosine similarity
``top_k``            exact top-k inner product search
``mixing``           per-domain sampling rates for a target token mix
``tokens``           tokenization into chunks that fit a training sequence
``packing``          packing those chunks into as few sequences as possible
``queries``          entry points that apply each operator to a directory of Parquet tables
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
