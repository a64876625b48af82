"""Text corpus preparation for language model training.

=================  ==========================================================================
``warc``           Indexed web archives, read using coalesced byte ranges
``extraction``     HTML main-content extraction using boosted trees over DOM nodes
``language``       Language identification with error-correcting output codes
``toxicity``       Calibrated toxicity scores from the nearest labelled examples
``digest_index``   Exact deduplication against a persistent, bucketed index
``jaccard``        Near-duplicate pairs and clusters by exact n-gram Jaccard similarity
``exact_search``   Exact top-k vector search by histogram selection
``curriculum``     Source mixing and training order based on weight schedules
``packing``        Sequence packing using fitted length patterns
``token_shards``   Shuffled, fixed-stride binary shards of token IDs
``stages``         Pipeline stages that chain these operators from documents to sequences
``queries``        Queries that apply each operator to a table directory
``jobs``           File-based jobs for each operator, run by ``python -m evenkeel.llm``
=================  ==========================================================================

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators select the
columns they need by name, so extra columns can have any name. IDs may be null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Serialise the code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
