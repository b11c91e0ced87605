"""Making the package importable by Python workers.

Jobs that run Python on executors (landing objects, the fare fit, streaming
batch handlers) call :func:`ship_package` first.  When the package is
installed on the executors this is harmless; otherwise it zips the package
into the session's shared folder and adds it with ``addPyFile`` once per
session.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

_shipped: set[tuple[str, str]] = set()


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in sorted(os.walk(root)):
            for name in sorted(names):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("tripmart", os.path.relpath(full, root))
                    info = zipfile.ZipInfo(arc, date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    data = buf.getvalue()
    return data, hashlib.sha256(data).hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Add this package to the workers' Python path, once per session and version."""
    from tripmart.plans.workspace import shared_dir

    sc = spark.sparkContext
    data, digest = _package_zip()
    key = (sc.applicationId, digest)
    if key in _shipped:
        return
    path = f"{shared_dir(spark)}/tripmart/_code/tripmart-{digest}.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        out = fs.create(jpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(path)
    _shipped.add(key)
