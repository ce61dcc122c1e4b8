"""The recurrent forecaster: NumPy arithmetic run inside Spark tasks.

Functions of these modules travel to executors by value, so tasks can run
them even where the package is not installed on the workers.
"""

from pyspark import cloudpickle

from vigia.models import lstm, scoring, training

for _module in (lstm, scoring, training):
    cloudpickle.register_pickle_by_value(_module)
