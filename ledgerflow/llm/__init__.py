"""Text corpus preparation for language models: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its code is pickled by value with each task, so executors need
the third-party libraries installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
