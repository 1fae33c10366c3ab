"""Spark session setup for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

# On tiny tables, query planning and compilation dominate the run time.
_LOW_OVERHEAD_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a non-UTC session without the library's recommended config, since results must not depend on either."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_LOW_OVERHEAD_CONF)
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .getOrCreate()
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark
