"""Session settings the jobs rely on for speed (never for correctness)."""

from __future__ import annotations

from pyspark.sql import SparkSession

# HotSpot does not JIT-compile methods above 8000 bytes of bytecode.
JIT_METHOD_LIMIT = 8000


def keep_generated_code_compiled(spark: SparkSession) -> None:
    """Make stages whose generated method would exceed the JIT limit fall back to split code.

    The typed trusted projection is wide; as one whole-stage method it
    exceeds what the JVM compiles and runs interpreted, several times
    slower.  Lowering ``spark.sql.codegen.hugeMethodLimit`` to the JIT limit
    makes Spark split such stages into small compiled methods.  A lower
    value already set is kept.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    current = spark.conf.get(key, None)
    if current is None or int(current) > JIT_METHOD_LIMIT:
        spark.conf.set(key, str(JIT_METHOD_LIMIT))
