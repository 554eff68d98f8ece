"""Where jobs put the files they make: landed exports, staged tables, stream state.

Everything goes below the shared folder that the cluster names in
``spark.checkpoint.dir``, so that any executor can read what another wrote and
a lost executor loses nothing. Only a local-mode session without that setting
gets a private temporary folder, registered as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session, from ``spark.checkpoint.dir``."""
    sc = _context(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and sc is not None:
        root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not (master or "").startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors; "
                "jobs write intermediate tables and stream state there"
            )
        root = tempfile.mkdtemp(prefix="roomledger-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def app_dir(spark: SparkSession) -> str:
    """Folder of this application below the shared root."""
    sc = _context(spark)
    app_id = sc.applicationId if sc is not None else spark.conf.get("spark.app.id", "app")
    return f"{shared_root(spark)}/roomledger/{app_id}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder for one run of a job."""
    return f"{app_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_name(key: str) -> str:
    """A short name derived from ``key`` (such as a source folder), the same on every call."""
    return hashlib.sha1(key.encode("utf-8")).hexdigest()[:10]


def stable_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder for ``name`` and ``key`` that later calls find again, also from another application."""
    return f"{shared_root(spark)}/roomledger/lasting/{name}-{stable_name(key)}"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` in the session's warehouse if the catalog does not know it.

    Its tables outlast the application and any checkpoint folder; a later application finds them by
    name if the catalog is kept too. The folder is new, so that a catalog that has forgotten
    the database never mixes old files into new tables.
    """
    if not database.replace("_", "").isalnum():
        raise ValueError(f"database name must be alphanumeric or underscore: {database!r}")
    if not spark.catalog.databaseExists(database):
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}-{uuid.uuid4().hex[:12]}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
