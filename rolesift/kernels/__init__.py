"""NumPy kernels that run inside Spark tasks, each on one Arrow batch or one group of bounded size.

Kernels are pickled by value with the calling task, so the library does not need to be installed on executors.
They must therefore not import anything from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
