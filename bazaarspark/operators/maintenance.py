"""Table maintenance as snapshot-to-snapshot jobs: patches, deletes, cascades, conforming.

Nothing is changed in place: each job takes the current snapshot(s) plus a
change table and returns new DataFrames, which ``sources.sinks`` publishes
as new versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarspark.session import checkpointed
from bazaarspark.sources.constraints import DELETE_ORDER, PRODUCT_LATER_COLUMNS, REFERENCES
from bazaarspark.sources.tables import MEDIA, SCHEMAS


def delete_rows(snapshot: DataFrame, keys: DataFrame, on: str) -> dict[str, DataFrame]:
    """Keyed delete from a table without dependants.

    ``keys`` has one column ``key`` (repeats allowed). Returns ``survivors``,
    ``removed`` and ``report`` (one row per distinct key with ``found``).
    """
    distinct_keys = keys.select("key").filter(F.col("key").isNotNull()).distinct()
    by_key = distinct_keys.withColumnRenamed("key", on)
    present = snapshot.select(on).distinct().withColumn("found", F.lit(True))
    report = (distinct_keys.join(present.withColumnRenamed(on, "key"), "key", "left")
                           .select("key", F.coalesce("found", F.lit(False)).alias("found")))
    return {"survivors": snapshot.join(by_key, on, "left_anti"),
            "removed": snapshot.join(by_key, on, "left_semi"),
            "report": report}


def cascade_delete(tables: dict[str, DataFrame], table: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Erase rows of ``table`` with ids in ``keys.key`` and everything that depends on them.

    References follow ``sources.constraints.REFERENCES``: cascading ones
    delete the child rows, set-null ones clear the column in surviving rows.
    Tables are visited parents first, so each table's deleted ids are known
    before its children are examined. Returns the new snapshot of every table
    and ``report``: per table, rows removed (a row reached twice counts once)
    and cells set to NULL in surviving rows. Order totals are left as they are.
    """
    deleted_ids: dict[str, DataFrame] = {
        table: keys.select(F.col("key").alias("id")).filter(F.col("id").isNotNull()).distinct()}
    out: dict[str, DataFrame] = {}
    report_parts = []
    for name in DELETE_ORDER:
        if name not in tables:
            continue
        df = tables[name]
        removed_flags, null_flags = [], []
        if name == table:
            hit = deleted_ids[table].withColumn("_self", F.lit(True))
            df = df.join(hit, "id", "left")
            removed_flags.append(F.col("_self").isNotNull())
        for i, ref in enumerate(r for r in REFERENCES if r.child == name and r.parent in deleted_ids):
            flag = f"_ref{i}"
            gone = deleted_ids[ref.parent].select(F.col("id").alias(ref.column)).withColumn(flag, F.lit(True))
            df = df.join(gone, ref.column, "left")
            (removed_flags if ref.on_delete == "cascade" else null_flags).append((ref.column, flag))
        removed = reduce(lambda a, b: a | b,
                         [f if not isinstance(f, tuple) else F.col(f[1]).isNotNull() for f in removed_flags],
                         F.lit(False))
        df = df.withColumn("_removed", removed)
        set_null_cells = F.lit(0)
        for column, flag in null_flags:
            hit = F.col(flag).isNotNull() & ~F.col("_removed")
            set_null_cells = set_null_cells + F.when(hit, 1).otherwise(0)
            df = df.withColumn(column, F.when(hit, F.lit(None)).otherwise(F.col(column)))
        df = df.withColumn("_nulls", set_null_cells)
        report_parts.append(df.agg(F.lit(name).alias("table_name"),
                                   F.count_if("_removed").cast("long").alias("rows_removed"),
                                   F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("values_set_null")))
        if any(r.parent == name for r in REFERENCES):
            # Several tables need these ids; each must not find them again through all its parents.
            deleted_ids[name] = checkpointed(df.filter("_removed").select("id").distinct())
        keep_cols = tables[name].columns
        out[name] = df.filter(~F.col("_removed")).select(*keep_cols)
    out["report"] = reduce(DataFrame.unionByName, report_parts)
    return out


def released_media(before: DataFrame, after: DataFrame, column: str = "images", key: str = "id") -> DataFrame:
    """Stored asset ids that a delete or replace leaves unreferenced.

    Ids found in ``column`` of rows of ``before`` that are gone from
    ``after``, that no remaining row references, and that are stored assets
    (bare links, whose ids start with 'url_', are skipped).
    """
    def asset_ids(df):
        return (df.select(F.explode(column).alias("m"))
                  .select(F.col("m.public_id").alias("public_id"))
                  .filter(F.col("public_id").isNotNull()))

    gone = before.join(after.select(key), key, "left_anti")
    return (asset_ids(gone).filter(~F.col("public_id").startswith("url_")).distinct()
                           .join(asset_ids(after).distinct(), "public_id", "left_anti"))


def apply_patches(snapshot: DataFrame, patches: DataFrame, key: str, columns: list[str],
                  keep_old_when: dict[str, str] | None = None, patch_key: str | None = None) -> DataFrame:
    """Bulk partial update: per row and column, the latest patch naming the column wins.

    ``patches`` carries ``patch_key`` (default: ``key``), ``seq``, ``set_fields array<string>`` and one
    column per patchable field. By default a named field overwrites, even
    with NULL. ``keep_old_when`` relaxes that per column: 'null' keeps the
    old value when the new one is NULL; 'blank' also when it is '' or 0.
    Patches for unknown rows are ignored. One aggregate per key, so patch
    logs of any length reduce map-side before the join.
    """
    keep_old_when = keep_old_when or {}
    aggs = []
    for c in columns:
        rule = keep_old_when.get(c)
        effective = F.array_contains("set_fields", c)
        if rule in ("null", "blank"):
            effective = effective & F.col(c).isNotNull()
        if rule == "blank":
            effective = effective & ~F.col(c).cast("string").rlike(r"^(-?0(\.0*)?)?$")
        aggs.append(F.max_by(F.struct(F.col(c).alias("v")), F.when(effective, F.col("seq"))).alias(f"_p_{c}"))
    latest = patches.withColumnRenamed(patch_key or key, "_pk").groupBy("_pk").agg(*aggs)
    joined = snapshot.join(latest, snapshot[key] == latest["_pk"], "left")
    cols = []
    for name in snapshot.columns:
        if name in columns:
            patched = F.col(f"_p_{name}")
            cols.append(F.when(patched.isNotNull(), patched["v"]).otherwise(snapshot[name])
                        .cast(snapshot.schema[name].dataType).alias(name))
        else:
            cols.append(snapshot[name])
    return joined.select(*cols)


def conform_products(df: DataFrame) -> DataFrame:
    """Bring an older products extract to the current schema.

    Columns added later get their defaults (vendor_id and icon NULL,
    specifications '[]'), and a NULL images list becomes empty. An extract
    that already has every column is returned as it is.
    """
    target = SCHEMAS["products"]
    if all(f.name in df.columns for f in target.fields):
        return df.select(*[f.name for f in target.fields])
    defaults = {name: (dtype, value) for name, dtype, value in PRODUCT_LATER_COLUMNS}
    cols = []
    for field in target.fields:
        if field.name in df.columns:
            col = F.col(field.name)
            if field.name == "images":
                col = F.coalesce(col, F.array().cast(T.ArrayType(MEDIA)))
            cols.append(col.cast(field.dataType).alias(field.name))
        else:
            dtype, value = defaults.get(field.name, (field.dataType.simpleString(), None))
            cols.append(F.lit(value).cast(dtype).alias(field.name))
    return df.select(*cols)
