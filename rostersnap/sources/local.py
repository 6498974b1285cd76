"""Small tables of driver-side metadata (listings, snapshot order, load logs).

The rows travel into the plan as one JSON text literal that Spark parses in the
JVM, so building the table costs one call however many rows it has, no Python
worker starts, and the plan holds it as a local relation. Only metadata whose
size was just counted on the driver (files, snapshots) goes through here,
never data rows; a table beyond ``INLINE_ROWS`` is distributed from the
driver instead.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INLINE_ROWS = 50_000
_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_TIMESTAMP_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _columns(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in ddl.split(","):
        name, kind = part.strip().split(None, 1)
        out.append((name.strip("`"), kind.strip()))
    return out


def _encode(value, kind: str):
    if value is None:
        return None
    if kind == "timestamp":
        # A naive value is local time, which is how PySpark hands timestamps to Python.
        return value.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
    if kind == "timestamp_ntz":
        return value.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if kind == "date":
        return value.isoformat()
    return value


def small_table(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """A DataFrame of ``rows`` with columns ``ddl`` (``"name type, ..."``, flat types only)."""
    cols = _columns(ddl)
    if len(rows) > INLINE_ROWS:
        return spark.createDataFrame([tuple(r) for r in rows], ddl)
    payload = json.dumps(
        [{n: _encode(v, t) for (n, t), v in zip(cols, row, strict=True)} for row in rows], ensure_ascii=False
    )
    struct = ",".join(f"`{n}`:{t}" for n, t in cols)
    parsed = F.from_json(
        F.lit(payload),
        f"array<struct<{struct}>>",
        {"timestampFormat": _TIMESTAMP, "timestampNTZFormat": _TIMESTAMP_NTZ, "dateFormat": "yyyy-MM-dd"},
    )
    return spark.range(1).select(F.inline(parsed))
