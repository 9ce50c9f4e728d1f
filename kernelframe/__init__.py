"""kernelframe: kernel support vector machines as Spark DataFrame jobs.

The library loads labelled feature vectors from raw text and matrix tables,
chooses a compact basis of kernel centres (k-means or greedy selection),
fits semiparametric kernel SVMs by iteratively re-weighted least squares or
mini-batch hinge gradients, compares them with linear baselines and reports
ROC curves, AUC and accuracy.  Per-row work runs on Spark executors; only
model-sized results (bases, weights, normal equations) reach the driver.

Subpackages:

* ``sources``   - typed readers and ingest jobs for the raw tables.
* ``functions`` - column expressions and vectorised NumPy kernels used inside tasks.
* ``operators`` - table-in, table-out operators (kernels, scoring, metrics, sampling).
* ``plans``     - iterative trainers and end-to-end training and evaluation jobs.
* ``streaming`` - Structured Streaming ingest, scoring and evaluation.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value so executors need no install."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
