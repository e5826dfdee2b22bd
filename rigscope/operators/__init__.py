"""DataFrame-to-DataFrame operators.  Each one takes and returns DataFrames,
so they compose with ``DataFrame.transform`` and stay lazy."""
