"""tessera: Spark-native jobs for traffic logs, bus trips, cell tables, documents and text streams.

Every job is a function from DataFrames to DataFrames built on Spark SQL built-ins, so Catalyst
plans it and Tungsten runs it; Python only appears where a job needs user code (the extension
points in :mod:`tessera.operators.extensions`) or keyed streaming state.
"""

__version__ = "0.1.0"
