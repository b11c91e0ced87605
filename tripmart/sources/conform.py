"""Conform a delivery to the raw layout: rename, align, retype, stamp provenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.exact import nan_to_null
from tripmart.functions.memo import per_jvm
from tripmart.schema import RAW_DATA_COLUMNS, RAW_RENAMES, SOURCE_COLUMNS


def rename_columns(df: DataFrame, mapping: dict[str, str] = RAW_RENAMES) -> DataFrame:
    """Apply the source-to-raw name map; names not in the map are kept."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def align_schema(
    df: DataFrame,
    columns: list[tuple[str, T.DataType]] = SOURCE_COLUMNS,
    keep: tuple[str, ...] = (),
    case_sensitive: bool = True,
) -> DataFrame:
    """Select ``columns`` in order: absent ones as typed NULLs, unknown ones dropped.

    Names match exactly by default, so a column called ``Airport_fee`` does
    not fill ``airport_fee``.  ``keep`` names extra columns to carry along.
    """
    if case_sensitive:
        present = {f.name: f.name for f in df.schema.fields}
    else:
        present = {f.name.lower(): f.name for f in df.schema.fields}
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    out = []
    for name, dtype in columns:
        key = name if case_sensitive else name.lower()
        if key in present:
            value = F.col(f"`{present[key]}`")
            if present[key] in floating and isinstance(dtype, T.IntegralType):
                value = nan_to_null(value)  # whole numbers have no NaN
            out.append(value.cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out, *[F.col(k) for k in keep])


def raw_value(name: str, dtype: T.DataType) -> Column:
    c = F.col(name).cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(c).alias(name)
    return c.alias(name)


def coerce_raw_types(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give the renamed columns their raw types; NaN becomes NULL."""
    return df.select(*raw_columns(tuple(keep)))


@per_jvm
def raw_columns(keep: tuple[str, ...]) -> list:
    return [raw_value(n, t) for n, t in RAW_DATA_COLUMNS] + [F.col(k) for k in keep]


def with_provenance(df: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Stamp each row with the load time (``source_file`` is carried by the reader)."""
    return df.withColumn("ingested_at", loaded_at if loaded_at is not None else F.current_timestamp())


def to_raw(source: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Source-shaped rows (19 columns, ``source_file``, ``source_row``) to the raw layout."""
    keep = tuple(k for k in ("source_file", "source_row") if k in source.columns)
    renamed = rename_columns(source)
    typed = coerce_raw_types(renamed, keep=keep)
    out = with_provenance(typed, loaded_at)
    if "source_row" not in out.columns:
        out = out.withColumn("source_row", F.lit(None).cast("long"))
    from tripmart.schema import RAW_STORED_NAMES

    return out.select(*RAW_STORED_NAMES)
