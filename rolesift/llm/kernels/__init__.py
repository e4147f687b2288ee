"""NumPy kernels for the corpus operators. Each processes one slice of a batch, or a sample of bounded size.

Kernels are pickled by value with the calling task, so their only rolesift imports are other kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
