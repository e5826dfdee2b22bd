"""rigscope: Spark jobs for vibration telemetry from motor-driven test rigs.

The engine turns rig log archives, raw accelerometer recordings, register
dumps and a live topic into typed tables; measures cycles; profiles them with
histograms, exact quantiles and spectrograms; fits a slow-cycle threshold per
machine configuration; and flags slow cycles in batch or on a stream.

Every operator is a DataFrame-to-DataFrame function that composes with
``DataFrame.transform``; the jobs in :mod:`rigscope.plans` wire them to tables.
"""

__version__ = "0.1.0"
