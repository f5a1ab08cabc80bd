"""vitrine: retail catalog refresh jobs on Spark.

From tables of already-landed storefront responses (paged product feeds, search
results, product documents and HTML pages), image downloads, the stored image
folder and the previously published sheet grid, vitrine derives each store's
sale and collection tables, merges every run over the previous snapshot and
combines all stores into deduplicated catalog tables.

Layers:
  sources    reading landed tables, final tries, scans of feeds, search
             results and product documents, the sheet grid, and sinks.
  functions  column expressions: loose JSON values, money, text, URLs, names.
  operators  DataFrame -> DataFrame jobs: stock, pricing, sizes, style,
             images, dedupe, limits, merges, assets and HTML pages.
  plans      end-to-end jobs of (spark, data_dir), one per published query.
  streaming  Structured Streaming versions of the landed-response jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python helpers that run inside tasks (entity decoding, HTML parsing) are
# shipped with the task by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
