"""Where a run keeps its tables: one folder per run under a shared root.

The root is the cluster's shared checkpoint folder (`spark.checkpoint.dir`), read
from the session, so every executor sees the same files and staged batches survive
the loss of an executor. Only when the session names no such folder (a local test
session) is a private folder made and set as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a private one if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        # A remote (Connect) session exposes no context; its server conf names the folder.
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="siltworks-")
    context.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Workspace:
    """Paths of the tables and folders of one refinery, all below `root`."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        """A new, empty workspace for one run, below the session's shared root."""
        return cls(f"{shared_root(spark)}/siltworks/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def users(self) -> str:
        return self.path("users")

    @property
    def deletions(self) -> str:
        return self.path("deletions")

    @property
    def landing(self) -> str:
        return self.path("landing")

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def checkpoints(self) -> str:
        return self.path("checkpoints")

    @property
    def catalog(self) -> str:
        return self.path("catalog")

    def staging(self, label: str) -> str:
        """A new folder for one staged intermediate result; never reused."""
        return self.path("_staging", f"{label}-{uuid.uuid4().hex[:12]}")

    @property
    def database(self) -> str:
        """A database name unique to this workspace."""
        return "siltworks_" + self.root.rsplit("-", 1)[-1].replace("/", "_")
