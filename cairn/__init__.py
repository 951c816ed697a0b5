"""cairn: a Spark-native library of data-analysis jobs.

Operators take and return DataFrames; the ``plans`` modules compose them
into named jobs of ``(spark, sf_dir)``, and ``streaming`` holds the
Structured Streaming jobs.
"""

import ctypes
import glob
import os


def _single_threaded_blas() -> None:
    """Run the driver's BLAS on one thread.

    Driver-side linear algebra here is on small model matrices (at most a
    few hundred wide).  A multi-threaded OpenBLAS pool in the driver process
    can deadlock next to the JVM gateway threads, and threads buy nothing at
    this size.  NumPy may already be loaded (PySpark imports it), so the
    pool size is also set through the bundled library when it is present.
    """
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        os.environ.setdefault(var, "1")
    try:
        import numpy

        base = os.path.dirname(numpy.__file__)
        for path in glob.glob(os.path.join(base, os.pardir, "numpy.libs", "*openblas*")):
            lib = ctypes.CDLL(path)
            for name in ("scipy_openblas_set_num_threads64_", "scipy_openblas_set_num_threads",
                         "openblas_set_num_threads64_", "openblas_set_num_threads"):
                if hasattr(lib, name):
                    getattr(lib, name)(1)
                    break
    except (ImportError, OSError):
        pass


_single_threaded_blas()
