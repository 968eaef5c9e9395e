"""Spark jobs for counting, ranking, auditing and archiving video camera detections."""

import sys

from pyspark import cloudpickle

from camtally.plans.ranking.core import top_items
from camtally.plans.ranking.job import run_job
from camtally.session import get_session
from camtally.sources.versions import read_current

# Pickle the package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.2.0"
__all__ = ["get_session", "read_current", "run_job", "top_items"]
