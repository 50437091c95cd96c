"""Related-article recommendations for wikis, computed on Spark.

``seealso.plans`` and ``seealso.streaming`` contain the jobs. They are built from the
DataFrame transformations in ``seealso.operators``, the column expressions in
``seealso.functions`` and the readers and writers in ``seealso.sources``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy and Unicode helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
