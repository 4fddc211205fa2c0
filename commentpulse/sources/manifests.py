"""Numbered manifests: small JSON files that say which folders make up a table's version.

A version becomes current when its manifest appears, which happens at once, so readers
see the table before or after a change and never a mix.  A table has one writer at a
time; a second one that publishes the same number fails.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from commentpulse.session import list_dir, publish_text, read_text


def _names(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in list_dir(spark, f"{path}/manifests") if n.endswith(".json"))


def current(spark: SparkSession, path: str) -> dict | None:
    """The newest manifest of the table at ``path``, or None before the first."""
    names = _names(spark, path)
    return json.loads(read_text(spark, f"{path}/manifests/{names[-1]}")) if names else None


def publish(spark: SparkSession, path: str, content: dict) -> None:
    """Make ``content`` the table's newest manifest."""
    names = _names(spark, path)
    number = int(names[-1].removesuffix(".json")) + 1 if names else 0
    publish_text(spark, f"{path}/manifests/{number:015d}.json", json.dumps(content))
