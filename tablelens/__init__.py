"""Profile, clean, model and query tables and documents with PySpark.

* ``functions``: column expressions.
* ``operators``: DataFrame transformations and model fitting.
* ``sources``: file readers and table storage.
* ``models``: interfaces for caller-supplied text models, and offline stubs.
* ``plans``: restartable batch jobs that write their results.
* ``streaming``: streaming versions of the batch jobs.
* ``queries``: predefined analyses of a lender's tables, built from all of the above.
"""

__version__ = "0.1.0"
