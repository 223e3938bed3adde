"""fieldmap: crop classification and crop mapping on Apache Spark.

Given a table of satellite and climate features per agricultural field, a
field layer with WKB geometries and tree-ensemble classifiers stored as
tables, fieldmap selects each model's features, scores every field in
parallel, joins the predicted crops to the parcels and produces crop tables,
vector crop maps and tiled raster crop maps.  Around that core it ships the
data jobs that feed and check it: observation de-duplication, monthly
climate and band composites, label cleaning, model evaluation, streaming
upserts and raster diagnostics.

Subpackages:

* ``functions`` - column-level helpers: the crop class dictionary, palette,
  WKB decoding and planar geometry measures.
* ``sources`` - readers and writers: tables, models, CSV, vector layers and
  GeoTIFF raster tiles.
* ``operators`` - DataFrame-to-DataFrame operators (profiles, scoring,
  rasterization, de-duplication, aggregations).
* ``plans`` - end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs with checkpointed upserts.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle fieldmap's functions by value into Spark tasks.

    Executors then need only PySpark, numpy and pandas, not an installed
    copy of fieldmap; shipping the package with ``--py-files`` works too.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
