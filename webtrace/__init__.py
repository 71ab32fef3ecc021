"""webtrace: Spark jobs that turn recorded browser-agent sessions into training datasets.

The package is organised by role:

* ``webtrace.functions``  - ``Column -> Column`` expressions (URLs, text, HTML, PII, time, binary)
* ``webtrace.sources``    - readers: tables, artifact listings, record files, workflow files
* ``webtrace.operators``  - ``DataFrame -> DataFrame`` operators (filters, scrubbing, split, stats, ...)
* ``webtrace.sinks``      - writers (JSONL, statistics, artifact stores)
* ``webtrace.plans``      - end-to-end jobs, one function per named query, each taking
  ``(spark, data_dir)`` and returning a DataFrame
* ``webtrace.streaming``  - Structured Streaming versions of the stateless and stateful jobs
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# The few pandas UDFs are defined in this package; ship their code with the task instead of
# requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
