"""Where jobs publish their tables and keep stream state."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from ledgerwell.session import work_dir

# Version of the streams' state layout. A stream whose operators or state
# change must bump it, since a checkpoint cannot be resumed with different state.
STREAM_STATE_VERSION = 3


def table_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of a published table: ``<root>/tables/<name>``, the root being
    the shared working folder unless given."""
    return f"{(root or work_dir(spark)).rstrip('/')}/tables/{name}"


def stream_dir(spark: SparkSession, name: str, source: str, root: str | None = None) -> str:
    """Folder holding a stream's checkpoint and output, one per source, so a
    rerun over the same source resumes from its checkpoint."""
    tag = hashlib.sha1(f"{source}|{STREAM_STATE_VERSION}".encode()).hexdigest()[:12]
    return f"{(root or work_dir(spark)).rstrip('/')}/streams/{name}-{tag}"
