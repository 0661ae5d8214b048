"""Session settings and the shared storage folder every job writes into."""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_SUBDIR = "spokes"
#: Names the folder of what must outlive an application: manifest, bronze tables, stream checkpoints, drained letters.
STATE_SETTING = "spark.spokes.state.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on.

    Every timestamp is naive (TIMESTAMP_NTZ); trips carry New York wall clock and
    everything else UTC.  Casts between naive and zoned values use the session
    zone, so the session runs in UTC.  Adaptive execution re-plans joins and
    coalesces shuffle partitions at runtime.
    """
    ship_python_helpers()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # As most JSON readers do, take the last of repeated keys.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def ship_python_helpers() -> None:
    """Send this package's Python helpers (UDFs, stream state functions) to workers by value.

    Executors then need no copy of the package installed to run them.
    """
    import spokes
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(spokes)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  On a cluster the setting is required,
    since every executor must see the same path; only a local-mode session,
    whose executor runs on the driver's machine, gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session: its only executor shares the driver's disk.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokes-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def state_dir(spark: SparkSession) -> str | None:
    """The folder of lasting state, or None if the session names none."""
    configured = spark.conf.get(STATE_SETTING, None)
    return configured.rstrip("/") if configured else None


def store_root(spark: SparkSession) -> str:
    """Folder for tables this library materialises during the application."""
    return checkpoint_root(spark).rstrip("/") + "/" + STORE_SUBDIR
