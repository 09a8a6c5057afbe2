"""Type-2 slowly changing dimensions maintained from a change log.

The change log holds one snapshot (rows without a change tag, the migration) and then one drop
per day of whole-row changes tagged INSERT or UPDATE. Maintenance for a drop D, on clock
C = 01:00 on D, is two steps on the previous dimension P:

* expire: current versions of keys with an UPDATE in D end at C and stop being current;
* insert: every change row of D becomes a version starting at C, with surrogate key
  max(P.sk) + its rank in D (key text, ingest_ts, updated, then the other raw fields); per key
  the version with the latest `updated`, then the largest key, stays open and current, the
  others are closed at C.

Applying a run of drops in order has a closed form, which `advance` computes in one set-based
pass from any stored dimension (and `rebuild` from the snapshot): surrogate keys are one dense
numbering of all change rows ordered by drop first, and a version that is current after its own
drop stays open until the first later drop holding an UPDATE of its key. The per-key timeline
holds one row per key and drop, so its size is bounded by the number of drops, never by the
number of change rows. `advance` can also emit the whole dimension after every drop of the run,
for dated snapshots, in the same pass.

A version has at most two states: as its own drop left it, and closed by a later UPDATE. So dated
snapshots are stored as `version_states`, each state once under the drop that brought it about, and
`snapshot_from_states` puts the whole dimension after any drop together again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorstar import settings
from tutorstar.functions.repair import clock_of, load_clock, strict_int, ts_lit
from tutorstar.operators.indexing import dense_index


@dataclass(frozen=True)
class DimensionSpec:
    """Natural key, surrogate key and typed attributes of one dimension."""

    name: str
    key: str
    sk: str
    attrs: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [self.sk, self.key, *[a for a, _ in self.attrs], "created_ts", "effective_start_ts",
                "effective_end_ts", "is_current", "source_batch_id", "raw_ingest_ts", "slv_ingest_ts"]

    @property
    def rank_order(self) -> list[Column]:
        """Order of change rows inside a drop: key text, ingest_ts, updated, then the other raw
        fields in table order, all ascending with NULL first."""
        rest = [a for a, _ in self.attrs] + ["created", "change_type", "source_batch_id"]
        return [F.col(c).asc_nulls_first() for c in [self.key, "ingest_ts", "updated", *rest]]


STUDENTS = DimensionSpec(
    "students", "student_id", "student_sk",
    (("first_name", "string"), ("last_name", "string"), ("sex", "string"), ("date_of_birth", "date"),
     ("grade", "int"), ("status", "string"), ("contract_rate", "decimal(10,2)")),
)
TUTORS = DimensionSpec(
    "tutors", "tutor_id", "tutor_sk",
    (("first_name", "string"), ("last_name", "string"), ("sex", "string"), ("date_of_birth", "date"),
     ("contract_rate", "decimal(10,2)"), ("active_students", "int")),
)



def _open() -> Column:
    return ts_lit(settings.OPEN_END)

_CHANGE_TAGS = [settings.INSERT, settings.UPDATE]


def _typed_attrs(spec: DimensionSpec) -> list[Column]:
    return [F.col(a).cast(t).alias(a) for a, t in spec.attrs]


def snapshot_rows(raw: DataFrame) -> DataFrame:
    """Rows of the migration snapshot: those without a change tag."""
    return raw.where(F.col("change_type").isNull())


def change_rows(raw: DataFrame) -> DataFrame:
    """Rows that add versions: tagged exactly INSERT or UPDATE, in a drop after the migration."""
    return raw.where(F.col("change_type").isin(*_CHANGE_TAGS)
                     & (F.col("ingest_date") > F.lit(settings.MIGRATION_DATE)))


def init_versions(raw: DataFrame, spec: DimensionSpec,
                  clock: dt.datetime = settings.MIGRATION_CLOCK) -> DataFrame:
    """Migration load: one open, current version per snapshot row; surrogate key = natural key."""
    c = ts_lit(clock)
    sbid = F.col("source_batch_id")
    return snapshot_rows(raw).select(
        strict_int(spec.key).alias(spec.sk),
        strict_int(spec.key).alias(spec.key),
        *_typed_attrs(spec),
        F.col("created").alias("created_ts"),
        F.col("updated").alias("effective_start_ts"),
        _open().alias("effective_end_ts"),
        F.lit(True).alias("is_current"),
        F.coalesce(sbid, F.lit("migration")).alias("source_batch_id"),
        F.when(sbid.isNull(), c).otherwise(F.col("ingest_ts")).alias("raw_ingest_ts"),
        c.alias("slv_ingest_ts"),
    )


def _max_sk(dim: DataFrame, spec: DimensionSpec) -> Column:
    """Largest surrogate key of `dim`, 0 when empty, as a scalar subquery."""
    return F.coalesce(dim.agg(F.max(spec.sk).cast("long")).scalar(), F.lit(0).cast("long"))


def _numbered_changes(changes: DataFrame, spec: DimensionSpec, base: Column) -> DataFrame:
    """Change rows as typed versions, numbered base+1.. by drop, then the in-drop rank order.

    Keeps `_drop`, `_updated` and `_is_update` for the current-version rules."""
    order = [F.col("ingest_date").asc(), *spec.rank_order]
    numbered = dense_index(changes, order, start=base)
    c = load_clock("ingest_date")
    return numbered.select(
        F.col("_idx").cast("int").alias(spec.sk),
        strict_int(spec.key).alias(spec.key),
        *_typed_attrs(spec),
        F.col("created").alias("created_ts"),
        c.alias("effective_start_ts"),
        F.col("source_batch_id"),
        F.col("ingest_ts").alias("raw_ingest_ts"),
        c.alias("slv_ingest_ts"),
        F.col("ingest_date").alias("_drop"),
        F.col("updated").alias("_updated"),
        (F.col("change_type") == settings.UPDATE).alias("_is_update"),
    )


def _close(versions: DataFrame, spec: DimensionSpec, winner: Column, next_update: Column) -> DataFrame:
    """Set end and current flag: non-winners close at their own clock; winners stay open until
    the next UPDATE drop of their key."""
    end = (F.when(~winner, F.col("slv_ingest_ts"))
           .when(next_update.isNull(), _open())
           .otherwise(load_clock(next_update)))
    current = winner & next_update.isNull()
    return (versions.withColumn("effective_end_ts", end)
            .withColumn("is_current", current)
            .select(*spec.columns))


def _replayed(prev: DataFrame, changes: DataFrame, spec: DimensionSpec, base_drop: dt.date) -> DataFrame:
    """Versions of `prev` (dated `base_drop`) and of `changes`, with `_drop`, the winner of their key in that drop
    (`_win`) and the first later drop that updates the key (`_next_update`). Those already closed are `_kept_as_is`."""
    versions = _numbered_changes(changes, spec, _max_sk(prev, spec))

    per_drop = versions.groupBy(spec.key, "_drop").agg(
        F.max(F.struct("_updated", spec.sk))[spec.sk].alias("_win"),
        F.max("_is_update").alias("_has_update"),
    )
    open_keys = prev.where(F.col("is_current")).select(spec.key).distinct().select(
        spec.key, F.lit(base_drop).alias("_drop"),
        F.lit(None).cast("int").alias("_win"), F.lit(False).alias("_has_update"))
    later = Window.partitionBy(spec.key).orderBy("_drop").rowsBetween(1, Window.unboundedFollowing)
    timeline = per_drop.unionByName(open_keys).withColumn(
        "_next_update", F.min(F.when(F.col("_has_update"), F.col("_drop"))).over(later))

    first_update = timeline.where(F.col("_drop") == F.lit(base_drop)).select(spec.key, "_next_update")
    still_open = (prev.where(F.col("is_current")).join(first_update, spec.key, "left")
                  .withColumn("_win", F.col(spec.sk)).withColumn("_drop", F.lit(base_drop)))
    closed = (prev.where(~F.col("is_current"))
              .withColumn("_win", F.lit(None).cast("int")).withColumn("_next_update", F.lit(None).cast("date"))
              .withColumn("_drop", F.lit(base_drop)))
    new = (versions.join(timeline.select(spec.key, "_drop", "_win", "_next_update"), [spec.key, "_drop"])
           .withColumn("effective_end_ts", F.lit(None).cast("timestamp_ntz"))
           .withColumn("is_current", F.lit(None).cast("boolean")))
    return (closed.select(*spec.columns, "_win", "_next_update", "_drop", F.lit(True).alias("_kept_as_is"))
            .unionByName(still_open.select(*spec.columns, "_win", "_next_update", "_drop", F.lit(False).alias("_kept_as_is")))
            .unionByName(new.select(*spec.columns, "_win", "_next_update", "_drop", F.lit(False).alias("_kept_as_is"))))


def advance(prev: DataFrame, raw: DataFrame, spec: DimensionSpec, drops: list[dt.date] | None,
            snapshots: bool = False) -> DataFrame:
    """The dimension after applying change drops `drops` (ascending, all later than the drops
    already in `prev`) to `prev`, exactly as applying them one at a time in order would.

    With `snapshots`, returns the whole dimension after every drop in `drops`, tagged with
    `snapshot_date`; otherwise only the dimension after the last one. `drops=None` applies
    every change drop after the migration (no snapshots)."""
    if drops is None:
        changes, base_drop = change_rows(raw), settings.MIGRATION_DATE
    else:
        drops = sorted(drops)
        if not drops:
            return prev.withColumn("snapshot_date", F.lit(None).cast("date")) if snapshots else prev
        changes = change_rows(raw).where(F.col("ingest_date").isin(*drops))
        base_drop = drops[0] - dt.timedelta(days=1)
    rows = _replayed(prev, changes, spec, base_drop)
    if snapshots and drops is not None:
        dates = F.array(*[F.lit(d) for d in drops])
        rows = rows.withColumn("snapshot_date", F.explode(F.filter(dates, lambda d: d >= F.col("_drop"))))
        as_of = F.col("snapshot_date")
    else:
        as_of = F.lit(drops[-1]) if drops is not None else F.col("_next_update")
    nxt = F.when(F.col("_next_update") <= as_of, F.col("_next_update"))
    winner = F.col(spec.sk) == F.col("_win")
    end = (F.when(F.col("_kept_as_is"), F.col("effective_end_ts"))
           .when(~winner, F.col("slv_ingest_ts"))
           .when(nxt.isNull(), _open())
           .otherwise(load_clock(nxt)))
    current = F.when(F.col("_kept_as_is"), F.col("is_current")).otherwise(winner & nxt.isNull())
    out = rows.withColumn("effective_end_ts", end).withColumn("is_current", current)
    return out.select(*spec.columns, *(["snapshot_date"] if snapshots and drops is not None else []))


# What a stored row is: part of a whole dimension, a version added by its drop, or an earlier version that its drop closed.
WHOLE, ADDED, CLOSED = "whole", "added", "closed"


def version_states(prev: DataFrame, raw: DataFrame, spec: DimensionSpec, drops: list[dt.date]) -> DataFrame:
    """What each of `drops` changes in the dimension, from `prev` on: the versions it adds, as it leaves them, and
    those it closes. `snapshot_date` is the drop and `entry` tells the two apart."""
    drops = sorted(drops)
    changes = change_rows(raw).where(F.col("ingest_date").isin(*drops))
    rows = _replayed(prev, changes, spec, drops[0] - dt.timedelta(days=1)).where(~F.col("_kept_as_is"))
    winner = F.col(spec.sk) == F.col("_win")
    added = F.when(F.col("_drop") >= F.lit(drops[0]), F.struct(
        F.col("_drop").alias("snapshot_date"), F.lit(ADDED).alias("entry"),
        F.when(winner, _open()).otherwise(F.col("slv_ingest_ts")).alias("end"), winner.alias("current")))
    closed = F.when(winner & F.col("_next_update").isNotNull(), F.struct(
        F.col("_next_update").alias("snapshot_date"), F.lit(CLOSED).alias("entry"),
        load_clock("_next_update").alias("end"), F.lit(False).alias("current")))
    states = rows.withColumn("_state", F.explode(F.array_compact(F.array(added, closed))))
    return (states.withColumn("effective_end_ts", F.col("_state.end")).withColumn("is_current", F.col("_state.current"))
            .select(*spec.columns, "_state.entry", "_state.snapshot_date"))


def snapshot_from_states(states: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The whole dimension after the last drop in `states`, which begin with a whole dimension or the first drop.

    A drop with an UPDATE of a key closes all its current versions, so a version stored as current has
    ended if a later drop closed any version of its key."""
    updates = (states.where(F.col("entry") == CLOSED).groupBy(spec.key)
               .agg(F.max("snapshot_date").alias("_last_update")))
    current = (states.where(F.col("is_current")).join(updates, spec.key, "left")
               .where(F.col("_last_update").isNull() | (F.col("_last_update") <= F.col("snapshot_date"))))
    ended = states.where(~F.coalesce(F.col("is_current"), F.lit(False)))
    return current.select(*spec.columns).unionByName(ended.select(*spec.columns))


def change_drops(raw: DataFrame) -> list[dt.date]:
    """Drops after the migration that hold change rows, ascending."""
    return sorted(r[0] for r in change_rows(raw).select("ingest_date").distinct().collect())


def rebuild(raw: DataFrame, spec: DimensionSpec, through: dt.date | None = None,
            before: dt.date | None = None) -> DataFrame:
    """The dimension after replaying the snapshot and every change drop in date order,
    optionally only the drops up to `through` or strictly before `before`."""
    if through is None and before is None:
        return advance(init_versions(raw, spec), raw, spec, None)
    drops = [d for d in change_drops(raw)
             if (through is None or d <= through) and (before is None or d < before)]
    return advance(init_versions(raw, spec), raw, spec, drops)


def expire(prev: DataFrame, raw: DataFrame, spec: DimensionSpec, drop: dt.date) -> DataFrame:
    """Merge step of drop D: current versions of keys with an UPDATE in D end at C."""
    c = ts_lit(clock_of(drop))
    updated = (raw.where((F.col("ingest_date") == F.lit(drop)) & (F.col("change_type") == settings.UPDATE))
               .select(strict_int(spec.key).alias(spec.key)).distinct()
               .withColumn("_hit", F.lit(True)))
    hit = F.col("is_current") & F.col("_hit").isNotNull()
    return (prev.join(updated, spec.key, "left")
            .withColumn("effective_end_ts", F.when(hit, c).otherwise(F.col("effective_end_ts")))
            .withColumn("is_current", F.when(hit, F.lit(False)).otherwise(F.col("is_current")))
            .select(*spec.columns))


def insert(prev: DataFrame, raw: DataFrame, spec: DimensionSpec, drop: dt.date) -> DataFrame:
    """Versions added by drop D, numbered after the largest surrogate key of `prev`."""
    changes = change_rows(raw).where(F.col("ingest_date") == F.lit(drop))
    versions = _numbered_changes(changes, spec, _max_sk(prev, spec))
    win = versions.groupBy(spec.key).agg(F.max(F.struct("_updated", spec.sk))[spec.sk].alias("_win"))
    joined = versions.join(win, spec.key)
    return _close(joined, spec, F.col(spec.sk) == F.col("_win"), F.lit(None).cast("date"))


def apply_drop(prev: DataFrame, raw: DataFrame, spec: DimensionSpec, drop: dt.date) -> DataFrame:
    """The whole dimension after drop D: expire, then insert."""
    return expire(prev, raw, spec, drop).unionByName(insert(prev, raw, spec, drop))


def as_of(dim: DataFrame, moment: dt.datetime) -> DataFrame:
    """Versions valid at `moment`: start at or before it, end after it."""
    t = ts_lit(moment)
    return dim.where((F.col("effective_start_ts") <= t) & (F.col("effective_end_ts") > t))


def integrity(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row of checks: versions, natural keys, current counts, overlapping interval pairs
    and repeated surrogate keys.

    Overlaps are counted by a sweep over interval start and end events per key, after
    collapsing equal events, so no pairs are formed: at each start time, the starts there
    overlap every interval still open and each other."""
    k = spec.key
    proper = dim.where(F.col("effective_start_ts") < F.col("effective_end_ts"))
    events = proper.select(k, F.col("effective_start_ts").alias("_t"), F.lit(1).alias("_s"), F.lit(0).alias("_e")) \
        .unionByName(proper.select(k, F.col("effective_end_ts").alias("_t"), F.lit(0).alias("_s"), F.lit(1).alias("_e")))
    events = events.groupBy(k, "_t").agg(F.sum("_s").alias("_s"), F.sum("_e").alias("_e"))
    upto = Window.partitionBy(k).orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum(F.col("_s") - F.col("_e")).over(upto), F.lit(0))
    pairs = (events.withColumn("_open", open_before - F.col("_e"))
             .groupBy(k).agg(F.sum(F.col("_s") * F.col("_open") + F.col("_s") * (F.col("_s") - 1) / 2).alias("_pairs")))

    per_key = (dim.groupBy(k).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_current")).alias("_cur"))
               .join(pairs, k, "left"))
    key_stats = per_key.agg(
        F.sum("_n").alias("versions"),
        F.count(F.lit(1)).alias("natural_keys"),
        F.sum("_cur").alias("current_versions"),
        F.count_if(F.col("_cur") == 0).alias("keys_without_current"),
        F.count_if(F.col("_cur") >= 2).alias("keys_with_many_current"),
        F.sum(F.coalesce(F.col("_pairs"), F.lit(0))).alias("overlapping_pairs"),
        F.lit(None).cast("long").alias("repeated_sks"),
    )
    repeated = (dim.groupBy(spec.sk).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("repeated_sks")))
    both = key_stats.unionByName(repeated, allowMissingColumns=True)
    names = ["versions", "natural_keys", "current_versions", "keys_without_current",
             "keys_with_many_current", "overlapping_pairs", "repeated_sks"]
    return both.agg(F.lit(spec.name).alias("dimension"),
                    *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in names])
