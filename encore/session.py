"""Session-level helpers: where lineage checkpoints and job outputs go."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.encore.outputDir"


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of this session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used as
    is.  Only when nothing is configured (a bare local session) a folder under
    the SQL warehouse is set, so that ``DataFrame.checkpoint`` can run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(_warehouse(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no folder is passed."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    return os.path.join(_warehouse(spark), "encore")


def output_path(spark: SparkSession, out_dir: str | None, table: str) -> str:
    base = out_dir if out_dir else output_root(spark)
    return base.rstrip("/") + "/" + table


_SHIPPED: set[str] = set()


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Make ``encore`` importable in Python workers before a pandas UDF runs.

    When the package is installed (site-packages) or already on the workers'
    ``PYTHONPATH`` nothing is done.  Otherwise the package's ``.py`` files are
    zipped once per application and added with ``addPyFile``, which is what
    ``spark-submit --py-files`` does: Spark ships the archive to every executor.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if "site-packages" in pkg_dir or any(os.path.abspath(p) == parent for p in paths):
        _SHIPPED.add(app)
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="encore-pyfiles-"), "encore.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
