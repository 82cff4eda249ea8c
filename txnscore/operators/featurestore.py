"""Keyed feature tables on Spark's catalog: create, look up, merge, read, drop.

A feature table ``db.name`` is a persistent view whose properties hold the
spec (primary keys, optional timestamp keys, description, current snapshot).
The data lives in managed Parquet snapshot tables ``db.name__v<k>``; a batch
merge writes the next snapshot and repoints the view, so a failed merge leaves
the table as it was and readers never see a half-written table.

Streams do not rewrite snapshots. Each micro-batch goes into the change log
``db.name__changes<k>`` of the current snapshot, in a partition of its own for
each stream and batch; a replayed batch overwrites that partition. Reads resolve
the newest row per key over snapshot plus change log, and ``compact`` folds the
log into a new snapshot. A micro-batch therefore costs its own size, not the
table's. ``db.name__seen<k>`` keeps a digest of every record folded so far, so
that one delivered again later still changes nothing.

Until the log is folded, what came from a faulty source can be taken back:
``db.name__withdrawn<k>`` lists such sources, and reads leave their rows out.

Repointing the view switches snapshot, log and digests at once, so a write that
is interrupted at any point changes no read. The tables of the snapshot before
stay until the next write, for readers at work. Batch writes and ``compact``
must not run while a stream writes to the same table.

Merges validate the source first: keys must be non-NULL and unique (unless a
sequence column orders duplicates) and every source column must exist in the
table. A source row replaces its key's whole row, NULLs included.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROP_KEYS = "txnscore.primary_keys"
PROP_TS_KEYS = "txnscore.timestamp_keys"
PROP_VERSION = "txnscore.snapshot"
PROP_PREVIOUS = "txnscore.previous_snapshot"
PROP_SEQUENCE = "txnscore.sequence_by"
# Change log: the record's digest, its place in the batch, where it came from, and the partition columns.
RECORD_COL, PLACE_COL, SOURCE_COL = "_record", "_place", "_source"
COMMIT_COL, STREAM_COL, BATCH_COL = "_commit", "_stream", "_batch"
# Tables that belong to one snapshot.
SNAPSHOT_TABLES = ("v", "changes", "seen", "withdrawn")


class FeatureTableError(ValueError):
    """A write that would break the table's key rules; the table is left unchanged."""


@dataclass
class FeatureTableSpec:
    name: str
    primary_keys: list[str]
    schema: T.StructType
    description: str = ""
    timestamp_keys: list[str] = field(default_factory=list)
    sequence_by: str | None = None
    snapshot: int = 1
    previous: int | None = None

    @property
    def keys(self) -> list[str]:
        return list(self.primary_keys) + [k for k in self.timestamp_keys if k not in self.primary_keys]

    def columns_frame(self, spark: SparkSession) -> DataFrame:
        """The spec as rows: position, column, type, is_key."""
        keys = {k.lower() for k in self.keys}
        rows = [(i + 1, f.name, f.dataType.simpleString(), f.name.lower() in keys)
                for i, f in enumerate(self.schema.fields)]
        return spark.createDataFrame(rows, "position int, column string, type string, is_key boolean")


@dataclass
class FeatureLookup:
    """Which features to attach from which table, by which key."""
    table_name: str
    lookup_key: str | list[str]
    feature_names: list[str] | None = None
    timestamp_lookup_key: str | None = None

    @property
    def keys(self) -> list[str]:
        return [self.lookup_key] if isinstance(self.lookup_key, str) else list(self.lookup_key)

    def to_dict(self) -> dict:
        return {"table_name": self.table_name, "lookup_key": self.lookup_key,
                "feature_names": self.feature_names,
                "timestamp_lookup_key": self.timestamp_lookup_key}

    @classmethod
    def from_dict(cls, d: dict) -> "FeatureLookup":
        return cls(d["table_name"], d["lookup_key"], d.get("feature_names"),
                   d.get("timestamp_lookup_key"))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _split(v: str | None) -> list[str]:
    return [x for x in (v or "").split(",") if x]


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


class FeatureStore:
    """Feature tables of one database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    # ---------------------------------------------------------------- names
    def _q(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _snap(self, name: str, k: int) -> str:
        return self._q(f"{name}__v{k}")

    def _side_table(self, spec: FeatureTableSpec, kind: str) -> DataFrame | None:
        """The digests (``seen``) or withdrawn sources of the current snapshot, or its change log, if any."""
        name = f"{self.database}.{spec.name}__{kind}{spec.snapshot}"
        return self.spark.table(name) if self.spark.catalog.tableExists(name) else None

    def _changes(self, spec: FeatureTableSpec) -> DataFrame | None:
        """The change log without rows of withdrawn sources, or None."""
        changes, withdrawn = self._side_table(spec, "changes"), self._side_table(spec, "withdrawn")
        if changes is None or withdrawn is None:
            return changes
        return changes.join(withdrawn, SOURCE_COL, "left_anti")

    # ----------------------------------------------------------------- spec
    def table_exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def get_table(self, name: str) -> FeatureTableSpec:
        if not self.table_exists(name):
            raise LookupError(f"feature table {self.database}.{name} does not exist")
        props = {r.key: r.value for r in
                 self.spark.sql(f"SHOW TBLPROPERTIES {self._q(name)}").collect()}
        if PROP_KEYS not in props:
            raise LookupError(f"{self.database}.{name} is not a feature table")
        info = self.spark.catalog.getTable(f"{self.database}.{name}")
        return FeatureTableSpec(
            name=name, primary_keys=_split(props.get(PROP_KEYS)),
            schema=self.spark.table(self._q(name)).schema,
            description=info.description or "",
            timestamp_keys=_split(props.get(PROP_TS_KEYS)),
            sequence_by=props.get(PROP_SEQUENCE) or None,
            snapshot=int(props.get(PROP_VERSION, "1")),
            previous=int(props[PROP_PREVIOUS]) if props.get(PROP_PREVIOUS) else None)

    def _point_view(self, spec: FeatureTableSpec, snapshot: int) -> None:
        props = {PROP_KEYS: ",".join(spec.primary_keys),
                 PROP_TS_KEYS: ",".join(spec.timestamp_keys),
                 PROP_SEQUENCE: spec.sequence_by or "",
                 PROP_VERSION: str(snapshot),
                 PROP_PREVIOUS: str(spec.snapshot) if snapshot != spec.snapshot else ""}
        prop_sql = ", ".join(f"{_sql_str(k)}={_sql_str(v)}" for k, v in props.items())
        cols = ", ".join(f"`{f.name}`" for f in spec.schema.fields)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._q(spec.name)} COMMENT {_sql_str(spec.description)} "
            f"TBLPROPERTIES ({prop_sql}) AS SELECT {cols} FROM {self._snap(spec.name, snapshot)}")

    def create_table(self, name: str, primary_keys: str | list[str], schema: T.StructType,
                     description: str = "", timestamp_keys: str | list[str] | None = None,
                     sequence_by: str | None = None) -> bool:
        """Create the table if absent. Returns False (and changes nothing) when it exists."""
        if self.table_exists(name):
            return False
        pks = [primary_keys] if isinstance(primary_keys, str) else list(primary_keys)
        tks = [timestamp_keys] if isinstance(timestamp_keys, str) else list(timestamp_keys or [])
        names = {f.name.lower() for f in schema.fields}
        for k in pks + tks:
            if k.lower() not in names:
                raise FeatureTableError(f"key column {k!r} is not in the schema")
        spec = FeatureTableSpec(name, pks, schema, description, tks, sequence_by, 1)
        self.spark.sql(f"CREATE TABLE {self._snap(name, 1)} ({_ddl(schema)}) USING parquet")
        self._point_view(spec, 1)
        return True

    def drop_table(self, name: str) -> None:
        """Drop the view, every snapshot and the change log of the table."""
        if self.table_exists(name):
            self.spark.sql(f"DROP VIEW IF EXISTS {self._q(name)}")
        prefix = f"{name}__"
        for t in self.spark.catalog.listTables(self.database):
            if t.name.startswith(prefix) and not t.isTemporary:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._q(t.name)}")

    # ------------------------------------------------------------- validate
    def _align(self, spec: FeatureTableSpec, df: DataFrame, extra: list | None = None,
               ignore: list[str] | None = None) -> DataFrame:
        """Source columns by name (ignoring case) in table order; absent ones NULL."""
        skip = {c.lower() for c in (ignore or [])}
        by_lower = {c.lower(): c for c in df.columns if c.lower() not in skip}
        known = {f.name.lower() for f in spec.schema.fields}
        unknown = [c for c in df.columns if c.lower() not in known and c.lower() not in skip]
        if unknown:
            raise FeatureTableError(
                f"source columns {unknown} are not in feature table {spec.name}")
        return df.select(*[
            (F.col(f"`{by_lower[f.name.lower()]}`") if f.name.lower() in by_lower
             else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields], *(extra or []))

    def validate_source(self, spec: FeatureTableSpec, df: DataFrame, allow_duplicates: bool = False) -> None:
        """Fail on NULL keys, and on repeated keys unless duplicates are allowed."""
        keys = spec.keys
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        if allow_duplicates:
            bad = df.where(null_key).select(*keys).limit(1).collect()
        else:
            bad = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                   .where((F.col("_n") > 1) | null_key).limit(1).collect())
        if bad:
            raise FeatureTableError(
                f"source for {spec.name} has a NULL or repeated key: {bad[0].asDict()}")

    # ---------------------------------------------------------------- write
    def _resolve(self, spec: FeatureTableSpec, rows: DataFrame, order: list) -> DataFrame:
        """Newest row per key by the given ordering expressions."""
        cols = [f.name for f in spec.schema.fields]
        best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.struct(*order))
        return rows.groupBy(*spec.keys).agg(best.alias("_r")).select("_r.*")

    def merged_frame(self, spec: FeatureTableSpec, target: DataFrame, source: DataFrame) -> DataFrame:
        """Target rows whose key the source lacks, plus the source rows (or newest by sequence)."""
        if spec.sequence_by:
            both = target.unionByName(source)
            cols = [f.name for f in spec.schema.fields]
            tiebreak = F.xxhash64(*[F.col(f"`{c}`") for c in cols])
            return self._resolve(spec, both, [F.col(spec.sequence_by), tiebreak])
        kept = target.join(source.select(*spec.keys), spec.keys, "left_anti")
        return kept.unionByName(source)

    def write_table(self, name: str, df: DataFrame, mode: str = "merge") -> None:
        """Merge (or overwrite) ``df`` into the table as a new snapshot.

        Validation runs before anything is written; any failure leaves the
        current snapshot in place.
        """
        spec = self.get_table(name)
        source = self._align(spec, df)
        self.validate_source(spec, source, allow_duplicates=bool(spec.sequence_by))
        if spec.sequence_by:
            cols = [f.name for f in spec.schema.fields]
            source = self._resolve(spec, source, [F.col(spec.sequence_by),
                                                  F.xxhash64(*[F.col(f"`{c}`") for c in cols])])
        if mode == "overwrite":
            result = source
        elif mode == "merge":
            result = self.merged_frame(spec, self.read_table(name), source)
        else:
            raise ValueError(f"unknown write mode {mode!r}")
        self._commit(spec, result)

    def _commit(self, spec: FeatureTableSpec, result: DataFrame) -> None:
        tables = {t.name for t in self.spark.catalog.listTables(self.database)}
        nxt = spec.snapshot + 1
        while tables & {f"{spec.name}__{kind}{nxt}" for kind in SNAPSHOT_TABLES}:
            nxt += 1
        seen, changes = self._side_table(spec, "seen"), self._changes(spec)
        if changes is not None:
            folded = changes.select(RECORD_COL)
            seen = (folded if seen is None else folded.union(seen)).distinct()
        if seen is not None:
            seen.write.format("parquet").saveAsTable(f"{self.database}.{spec.name}__seen{nxt}")
        result.write.format("parquet").saveAsTable(f"{self.database}.{spec.name}__v{nxt}")
        self._point_view(spec, nxt)
        if spec.previous is not None:
            for kind in SNAPSHOT_TABLES:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._q(f'{spec.name}__{kind}{spec.previous}')}")

    # ----------------------------------------------------------- change log
    def append_changes(self, name: str, df: DataFrame, batch_id: int, order: str | None = None,
                       stream: str = "", record: str | None = None, source: str | None = None) -> None:
        """Write one micro-batch of changes; rewriting the same batch of a stream replaces it.

        ``order`` names a column, a string or a whole number from 0, ranking rows
        of one key inside the batch (the greater is later); without it, and
        without a sequence column in the spec, the batch's keys must be unique.
        ``stream`` tells apart the streams that write to the table. ``record``
        names a column with the text each row was read from: equal texts are the
        same record delivered again. Without it, rows with equal values are.
        ``source`` names a column that tells where a row came from, for :meth:`withdraw`.
        """
        spec = self.get_table(name)
        extra = {c for c in (order, record, source) if c}
        place = F.col(order).cast("string") if order else F.lit("")
        if order and dict(df.dtypes)[order] != "string":
            place = F.lpad(place, 20, "0")
        # to_json() keeps apart rows whose value only moved to another column.
        text = F.col(record) if record else F.to_json(F.struct(*[c for c in df.columns if c not in extra]))
        origin = F.col(source) if source else F.lit(None)
        rows = self._align(spec, df, extra=[F.sha2(text, 256).alias(RECORD_COL), place.alias(PLACE_COL),
                                            origin.cast("string").alias(SOURCE_COL)], ignore=list(extra))
        self.validate_source(spec, rows, allow_duplicates=bool(order or spec.sequence_by))
        tbl = f"{self.database}.{name}__changes{spec.snapshot}"
        writer = hashlib.sha256(stream.encode()).hexdigest()[:16]
        # Batches are ordered as they first came; one written again keeps its place.
        written = {}
        if self.spark.catalog.tableExists(tbl):
            for row in self.spark.sql(f"SHOW PARTITIONS {tbl}").collect():
                part = dict(p.split("=", 1) for p in row[0].split("/"))
                written[part[STREAM_COL], int(part[BATCH_COL])] = int(part[COMMIT_COL])
        commit = written.get((writer, int(batch_id)), max(written.values(), default=-1) + 1)
        out = rows.withColumns({COMMIT_COL: F.lit(commit).cast("bigint"), STREAM_COL: F.lit(writer),
                                BATCH_COL: F.lit(int(batch_id)).cast("bigint")})
        if not self.spark.catalog.tableExists(tbl):
            (out.limit(0).write.format("parquet").partitionBy(COMMIT_COL, STREAM_COL, BATCH_COL).saveAsTable(tbl))
        # Replace only this batch's partition. The setting goes on the writing
        # session too: inside foreachBatch that is the stream's own session.
        out.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(tbl)

    def withdraw(self, name: str, sources: DataFrame) -> None:
        """Take back every change that came from ``sources``, a frame with one column of their names.

        The table then reads as if they had never delivered anything: their keys
        return to the latest other change or the stored row, and a record that
        another source repeats counts from there. A batch written again stays
        withdrawn. Changes folded by a batch write or :meth:`compact` are part of
        the stored rows and remain. Withdrawing a source twice changes nothing.
        """
        spec = self.get_table(name)
        named = sources.toDF(SOURCE_COL).select(F.col(SOURCE_COL).cast("string")).dropna().distinct()
        known = self._side_table(spec, "withdrawn")
        if known is not None:
            named = named.join(known, SOURCE_COL, "left_anti")
        named.write.format("parquet").mode("append").saveAsTable(f"{self.database}.{name}__withdrawn{spec.snapshot}")

    def read_table(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Current rows: the snapshot, with change-log rows replacing their keys.

        Only the log is resolved; stored rows of other keys pass through. Among
        change rows of a key, the latest (by batch, then order) wins, where a
        record delivered again counts at its first appearance, so a replay
        never rolls a key back. With a sequence column, the greatest sequence
        wins first. ``keys`` limits the read to the primary keys it holds (a
        semi-join).
        """
        spec = self.get_table(name)
        base = self.spark.table(self._snap(spec.name, spec.snapshot))
        pks = list(spec.primary_keys)
        if keys is not None:
            base = base.join(keys.select(*pks).distinct(), pks, "left_semi")
        changes, seen = self._changes(spec), self._side_table(spec, "seen")
        if changes is None:
            return base
        if keys is not None:
            changes = changes.join(keys.select(*pks).distinct(), pks, "left_semi")
        if seen is not None:
            changes = changes.join(seen, RECORD_COL, "left_anti")
        cols = [f.name for f in spec.schema.fields]
        values = F.struct(*[F.col(f"`{c}`") for c in cols])
        first_seen = changes.groupBy(*spec.keys, RECORD_COL).agg(
            F.min(F.struct(COMMIT_COL, PLACE_COL)).alias("_first"), F.first(values).alias("_r"))
        order = ([F.col(f"_r.{spec.sequence_by}")] if spec.sequence_by else []) + [F.col("_first"), F.col(RECORD_COL)]
        latest = (first_seen.groupBy(*spec.keys).agg(F.max_by(F.col("_r"), F.struct(*order)).alias("_r"))
                  .select("_r.*"))
        if spec.sequence_by:
            # The stored row stays when its sequence is the greater one.
            both = base.select(*cols).withColumn("_new", F.lit(0)).union(latest.select(*cols).withColumn("_new", F.lit(1)))
            return (both.groupBy(*spec.keys).agg(F.max_by(values, F.struct(spec.sequence_by, "_new")).alias("_r"))
                    .select("_r.*"))
        return base.select(*cols).join(latest, list(spec.keys), "left_anti").union(latest.select(*cols))

    def compact(self, name: str) -> None:
        """Fold the change log into a new snapshot; an absent log changes nothing."""
        spec = self.get_table(name)
        if self._side_table(spec, "changes") is not None:
            self._commit(spec, self.read_table(name))

    def compact_checked(self, name: str) -> None:
        """:meth:`compact`, then fail if the table does not read exactly as before."""
        def digest() -> tuple:
            rows = self.read_table(name)
            text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]))
            return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(text))).first())

        before = digest()
        self.compact(name)
        if digest() != before:
            raise RuntimeError(f"compaction changed what {self.database}.{name} holds")

    # --------------------------------------------------------------- lookup
    def lookup(self, df: DataFrame, lookups: list[FeatureLookup]) -> DataFrame:
        """Attach each lookup's features by key; every input row is kept."""
        from txnscore.operators.lookup import apply_lookups
        return apply_lookups(df, lookups, self.read_for_lookup)

    def read_for_lookup(self, lookup: FeatureLookup) -> DataFrame:
        return self.read_table(lookup.table_name)


def lookups_to_json(lookups: list[FeatureLookup]) -> str:
    return json.dumps([lk.to_dict() for lk in lookups])


def lookups_from_json(text: str) -> list[FeatureLookup]:
    return [FeatureLookup.from_dict(d) for d in json.loads(text)]
