"""Temporary views for ad-hoc SQL over parsed samples and names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(samples: DataFrame, names: DataFrame | None = None,
                   samples_view: str = "logs", names_view: str = "names") -> None:
    """Expose parsed samples (and names) to ``spark.sql`` as temporary views,
    so that analysts can write the same queries in SQL; the plans Catalyst
    builds are the same either way."""
    samples.createOrReplaceTempView(samples_view)
    if names is not None:
        names.createOrReplaceTempView(names_view)
