"""starmart: spec-driven star schemas and census analytics on Apache Spark.

A declarative :class:`~starmart.spec.StarSpec` names the dimensions (tuples of
typed columns) and measures of a flat input table.  From it the library builds
dimension tables with reproducible surrogate keys, the matching fact table,
checks primary- and foreign-key integrity, publishes the star to Parquet or a
JDBC database and answers dashboard questions over it.  Every step is a
DataFrame plan that Spark partitions, shuffles and optimises; nothing is
collected to the driver beyond small metadata (counts, header names).
"""

from starmart.spec import DimensionSpec, Star, StarSpec

__all__ = ["DimensionSpec", "Star", "StarSpec"]
