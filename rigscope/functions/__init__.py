"""Column expressions: parsing, formatting, register decoding, rig labels and
histogram binning.  All of them are built-in Spark expressions."""
