"""Jobs that prepare text, vectors, pages and conversations for training language models.

Functions that run inside tasks travel with their code, so executors need
numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
