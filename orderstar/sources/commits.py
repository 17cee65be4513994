"""Commit markers: one small JSON file per committed version, written last.

A version (a raw snapshot, a processed star set, a warehouse table version)
is visible only once its marker exists. Markers are never overwritten, so a
folder of markers is also a valid file-stream source, and a run that stops
before its marker leaves readers on the previous version.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

MARKER_SCHEMA = "id string, kind string, input_id string, tables array<string>, committed_at string"


_last_issued: list[dt.datetime] = []


def new_id(clock: dt.datetime | None = None) -> str:
    """A sortable UTC id ``yyyyMMddTHHmmssSSSZ`` (no colons, safe in paths and globs).

    Without an explicit ``clock``, ids issued by one process strictly
    increase, even several within one millisecond.
    """
    now = clock or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    now = now.replace(microsecond=now.microsecond // 1000 * 1000)
    if clock is None:
        if _last_issued and now <= _last_issued[0]:
            now = _last_issued[0] + dt.timedelta(milliseconds=1)
        _last_issued[:] = [now]
    return now.strftime("%Y%m%dT%H%M%S") + f"{now.microsecond // 1000:03d}Z"


def marker_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, root: str, version_id: str, kind: str,
                 tables: list[str] | tuple[str, ...] = (), input_id: str | None = None,
                 extra: dict | None = None) -> bool:
    """Publish ``version_id`` under ``root`` by writing its marker file ``_commits/<id>.json``.

    The body goes to a hidden temporary name first and is renamed into
    place, so a reader or a file stream never sees half a marker. An existing
    marker is left as it is (a replayed commit changes nothing); the return
    value says whether this call created it. ``extra`` carries facts about
    the version known at write time, such as row counts and column lists.
    """
    body = {"id": version_id, "kind": kind, "input_id": input_id, "tables": list(tables),
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), **(extra or {})}
    final, fs = _fs(spark, f"{marker_dir(root)}/{version_id}.json")
    if fs.exists(final):
        return False
    tmp, _ = _fs(spark, f"{marker_dir(root)}/.{version_id}.json.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps(body).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        return False
    return True


def committed_ids(spark: SparkSession, root: str) -> list[str]:
    """Ids of all committed versions under ``root``, oldest first (a listing, no job)."""
    names = child_names(spark, marker_dir(root))
    return sorted(n[:-5] for n in names if n.endswith(".json") and not n.startswith("."))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    jpath, fs = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(jpath)] if fs.exists(jpath) else []


def read_json(spark: SparkSession, path: str) -> dict:
    """A small JSON file, read directly."""
    jpath, fs = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))


def read_marker(spark: SparkSession, root: str, version_id: str) -> dict:
    """The body of one marker (a few hundred bytes)."""
    return read_json(spark, f"{marker_dir(root)}/{version_id}.json")


def latest_marker(spark: SparkSession, root: str) -> dict | None:
    """The newest committed marker, resolved once, as a dict; None when nothing is committed."""
    ids = committed_ids(spark, root)
    return read_marker(spark, root, ids[-1]) if ids else None


def latest_id(spark: SparkSession, root: str) -> str | None:
    ids = committed_ids(spark, root)
    return ids[-1] if ids else None


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)
