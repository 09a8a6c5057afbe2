"""Stateful jobs: the silver store, the daily load, resuming after a stop, and the gold refresh.

Silver layout below one root folder (all tables Parquet, with declared schemas):

  fct_sessions/load_date=D/      session facts loaded from drop D
  err_sessions/load_date=D/      error log of drop D
  err_people/load_date=D/        error log of the student and tutor changes of drop D
  dim_students/snapshot_date=D/  what drop D changed in the student dimension, or the whole of it
  dim_tutors/snapshot_date=D/    the same of the tutor dimension
  dim_subjects/, dim_appt_status/  the static lookups
  day_students/load_date=D/      per session day, the sessions of drop D and a sketch of their students
  loads/drop=D/                  one row per completed drop with the rows written per table
  rev_changes/load_date=D/       by how much drop D changes each row of the revenue report
  gold/active_students/, gold/monthly_rev/eomonth=M/

Every write replaces exactly the partition of the drop being loaded (dynamic partition
overwrite). The whole dimension after any drop is read back with `snapshot`, so every drop keeps a
dated snapshot while each state of a version is stored once. A drop's part is computed from the
snapshot of an earlier drop, never written over what it read. Rerunning a drop, or finishing a drop that stopped part way,
therefore leaves the same tables as one clean run. A drop counts as done only once its row in
`loads` says so, which is withdrawn before anything else of a reload and written after every
other step. The old rows of a drop stay readable until the new ones are written.

A write whose columns differ from the declared ones, by name or type, is refused.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from tutorstar import settings
from tutorstar.functions.repair import clock_of
from tutorstar.operators import lookups, scd2
from tutorstar.operators.day_summaries import day_summaries, merged_summaries
from tutorstar.plans import facts as fact_plans
from tutorstar.plans import reports
from tutorstar.sources.drops import raw_schema, read_drops, stage_parquet_drops
from tutorstar.sources.tables import RAW_TABLES, read_table

log = logging.getLogger(__name__)

_TYPES = {"int": IntegerType(), "string": StringType(), "date": DateType(), "decimal(10,2)": DecimalType(10, 2),
          "long": LongType(), "double": DoubleType(), "ts": TimestampNTZType(), "bool": BooleanType()}


def _schema(fields: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _TYPES[t]) for n, t in fields])


FACT_SCHEMA = _schema([("session_id", "int"), ("student_id", "int"), ("tutor_id", "int"), ("subject_id", "int"),
                       ("session_ts", "ts"), ("session_date", "date"), ("duration", "double"), ("status", "int"),
                       ("source_batch_id", "string"), ("raw_ingest_ts", "ts"), ("slv_ingest_ts", "ts"),
                       ("load_date", "date")])
ERROR_SCHEMA = _schema([("raw_session_id", "string"), ("raw_student_id", "string"), ("raw_tutor_id", "string"),
                        ("raw_subject_id", "string"), ("raw_stamp", "ts"), ("raw_duration", "string"),
                        ("raw_status", "string"), ("source_batch_id", "string"), ("source_ingest_ts", "ts"),
                        ("source_err_desc", "string"), ("slv_ingest_ts", "ts"), ("load_date", "date")])
PEOPLE_ERROR_SCHEMA = _schema([("source_table", "string"), ("person_id", "string"), ("change_type", "string"), ("updated", "ts"),
                               ("source_batch_id", "string"), ("ingest_ts", "ts"), ("ingest_date", "date"), ("reason", "string"),
                               ("load_date", "date")])
LOADS_SCHEMA = _schema([("facts", "long"), ("errors", "long"), ("students", "long"), ("tutors", "long"),
                        ("completed_at", "ts"), ("drop", "date")])

DAY_SCHEMA = StructType([StructField("sessions", LongType()), StructField("students", BinaryType()), StructField("session_date", DateType()),
                         StructField("load_date", DateType())])


def dimension_schema(spec: scd2.DimensionSpec) -> StructType:
    return _schema([(spec.sk, "int"), (spec.key, "int"), *spec.attrs, ("created_ts", "ts"),
                    ("effective_start_ts", "ts"), ("effective_end_ts", "ts"), ("is_current", "bool"),
                    ("source_batch_id", "string"), ("raw_ingest_ts", "ts"), ("slv_ingest_ts", "ts"),
                    ("entry", "string"), ("snapshot_date", "date")])


class SchemaMismatch(TypeError):
    """Rows to be written don't have the declared columns; the message names the differences."""


def declared(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """`df` with its columns in declared order; refused unless names and types are those of `schema`."""
    want, have = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (schema, df.schema))
    if want != have:
        wrong = [f"{c}: {have.get(c, 'absent')} instead of {want.get(c, 'none')}" for c in {**want, **have} if want.get(c) != have.get(c)]
        raise SchemaMismatch(f"{table} isn't written: {'; '.join(wrong)}")
    return df.select(*schema.names)


class StepFailed(RuntimeError):
    """A step of a load failed; the message names the drop and the step."""


class RawDrops:
    """The three raw tables, read afresh on every access so that new drops are discovered.

    `landed` reads Parquet drop folders (`<root>/<table>/ingest_date=D/`), the layout the loads
    prune on; `text` reads folders of the same names with delimited text, as the daily extract lands
    them; `tables` reads one table per raw table (`<root>/<table>.parquet`); `batches` reads the
    records that a stream of text lines has kept (`<root>/<table>/batch=N/ingest_date=D/`)."""

    def __init__(self, spark: SparkSession, root: str, layout: str = "landed"):
        self.spark, self.root, self.layout = spark, root.rstrip("/"), layout

    def table(self, name: str) -> DataFrame:
        if self.layout == "tables":
            return read_table(self.spark, self.root, name)
        if self.layout == "text":
            return read_drops(self.spark, f"{self.root}/{name}", name)
        if self.layout == "batches":
            schema = raw_schema(name).add("batch", LongType()).add("ingest_date", DateType())
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").drop("batch")
        return self.spark.read.parquet(f"{self.root}/{name}")

    @property
    def sessions(self) -> DataFrame:
        return self.table("raw_sessions")

    @property
    def students(self) -> DataFrame:
        return self.table("raw_students")

    @property
    def tutors(self) -> DataFrame:
        return self.table("raw_tutors")

    def drops(self) -> list[dt.date]:
        """Daily drops after the migration present in any raw table, ascending."""
        dates = None
        for name in RAW_TABLES:
            d = self.table(name).select("ingest_date")
            dates = d if dates is None else dates.unionByName(d)
        found = dates.where(F.col("ingest_date") > F.lit(settings.MIGRATION_DATE)).distinct().collect()
        return sorted(r[0] for r in found)

    @staticmethod
    def stage(spark: SparkSession, source_root: str, root: str) -> "RawDrops":
        """Land the raw tables of a folder of tables as drop folders below `root`."""
        for name in RAW_TABLES:
            stage_parquet_drops(read_table(spark, source_root, name), f"{root.rstrip('/')}/{name}")
        return RawDrops(spark, root)


class SilverStore:
    """Typed silver and gold tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stored(self, name: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """A stored table with its declared columns; one not yet written reads as empty."""
        if not self._stored(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def facts(self) -> DataFrame:
        return self.read("fct_sessions", FACT_SCHEMA)

    def errors(self) -> DataFrame:
        return self.read("err_sessions", ERROR_SCHEMA)

    def people_errors(self) -> DataFrame:
        return self.read("err_people", PEOPLE_ERROR_SCHEMA)

    def loads(self) -> DataFrame:
        return self.read("loads", LOADS_SCHEMA)

    def completed(self) -> list[dt.date]:
        return sorted(r[0] for r in self.loads().where("completed_at is not null").select("drop").distinct().collect())

    def withdraw(self, drops: list[dt.date]) -> None:
        """Record `drops` as not completed, so that a reload that stops part way is taken up again."""
        done = [d for d in self.completed() if d in drops]
        if done:
            rows = [(None, None, None, None, None, d) for d in done]
            self.write_partitioned(self.spark.createDataFrame(rows, LOADS_SCHEMA), "loads", "drop")

    def snapshots(self, spec: scd2.DimensionSpec) -> DataFrame:
        """What is stored of the dated snapshots: whole dimensions, and what later drops changed in them."""
        return self.read(f"dim_{spec.name}", dimension_schema(spec))

    def dimension(self, spec: scd2.DimensionSpec, before: dt.date | None = None) -> DataFrame | None:
        """The latest dimension snapshot, or the latest one strictly before `before`."""
        last = self.last_snapshot(spec, before)
        return None if last is None else self.snapshot(spec, last)

    def last_snapshot(self, spec: scd2.DimensionSpec, before: dt.date | None = None) -> dt.date | None:
        """The date of the latest snapshot, or of the latest one strictly before `before`."""
        snaps = self.snapshots(spec)
        if before is not None:
            snaps = snaps.where(F.col("snapshot_date") < F.lit(before))
        return snaps.agg(F.max("snapshot_date")).first()[0]

    def write_partitioned(self, df: DataFrame, name: str, column: str) -> None:
        """Replace the partitions present in `df`."""
        # Rebalance on the partition column: few files per partition, while adaptive execution
        # still splits a partition that is too large into several tasks.
        (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(self.path(name)))

    def replace_drops(self, df: DataFrame, name: str, schema: StructType, drops: list[dt.date] | None = None,
                      column: str = "load_date") -> None:
        """Replace the rows loaded from `drops` (default: all), also of those that now give no rows."""
        def files() -> set:
            if not self._stored(name):
                return set()
            stored = self.read(name, schema).where(F.col(column).isin(*drops) if drops is not None else F.lit(True))
            return {tuple(r) for r in stored.groupBy(column).agg(F.min("_metadata.file_name")).collect()}

        old = files()
        self.write_partitioned(declared(df, schema, name), name, column)
        # Hardly ever any: drops that had rows and were corrected to have none.
        empty = self.spark.createDataFrame([], schema).drop(column)
        for day, _ in sorted(old & files()) if old else ():
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={day}")

    def write_snapshot(self, dim: DataFrame, spec: scd2.DimensionSpec, drop: dt.date) -> None:
        """Store a whole dimension as the snapshot after `drop`."""
        name, whole = f"dim_{spec.name}", dim.withColumn("entry", F.lit(scd2.WHOLE)).withColumn("snapshot_date", F.lit(drop))
        self.write_partitioned(declared(whole, dimension_schema(spec), name), name, "snapshot_date")

    def write_changes(self, states: DataFrame, spec: scd2.DimensionSpec, drops: list[dt.date]) -> None:
        """Replace the snapshots after `drops` by what each of these drops changed since the one before it."""
        self.replace_drops(states, f"dim_{spec.name}", dimension_schema(spec), drops, column="snapshot_date")

    def snapshot(self, spec: scd2.DimensionSpec, drop: dt.date) -> DataFrame:
        """The whole dimension as it was after `drop`."""
        states = self.snapshots(spec).where(F.col("snapshot_date") <= F.lit(drop))
        whole = states.where(F.col("entry") == scd2.WHOLE).agg(F.max("snapshot_date")).first()[0]
        return scd2.snapshot_from_states(states if whole is None else states.where(F.col("snapshot_date") >= F.lit(whole)), spec)

    def create_tables(self) -> None:
        """Create the fact, error and dimension tables that don't exist yet, with their declared columns."""
        dimensions = [(f"dim_{spec.name}", dimension_schema(spec), "snapshot_date") for spec in (scd2.STUDENTS, scd2.TUTORS)]
        for name, schema, column in [("fct_sessions", FACT_SCHEMA, "load_date"), ("err_sessions", ERROR_SCHEMA, "load_date"), *dimensions]:
            if not self._stored(name):
                self.write_partitioned(self.spark.createDataFrame([], schema), name, column)

    def write_lookups(self) -> None:
        """Declare the two static lookup dimensions."""
        lookups.seed_subjects(self.spark).write.mode("overwrite").parquet(self.path("dim_subjects"))
        lookups.seed_statuses(self.spark).write.mode("overwrite").parquet(self.path("dim_appt_status"))

    def counts(self, drops: list[dt.date]) -> dict:
        """Facts and errors stored from each of `drops`, and the size of both dimensions after it, in one pass."""
        out = {d: {"facts": 0, "errors": 0, "students": 0, "tutors": 0} for d in drops}
        parts = [(key, df.where(F.col("load_date").isin(*drops)), "load_date", F.lit(None))
                 for key, df in [("facts", self.facts()), ("errors", self.errors())]]
        # Versions that a drop closed were counted when they were added.
        parts += [(spec.name, self.snapshots(spec).where(F.col("entry") != scd2.CLOSED), "snapshot_date", F.col("entry"))
                  for spec in (scd2.STUDENTS, scd2.TUTORS)]
        tagged = None
        for key, df, col, entry in parts:
            one = df.select(F.lit(key).alias("t"), F.col(col).alias("d"), entry.cast("string").alias("entry"))
            tagged = one if tagged is None else tagged.unionByName(one)
        sizes = {"students": [], "tutors": []}
        for key, d, entry, n in tagged.groupBy("t", "d", "entry").count().collect():
            if key in sizes:
                sizes[key].append((d, entry == scd2.WHOLE, n))
            else:
                out[d][key] = n
        for key, stored in sizes.items():
            for drop in drops:
                start = max((d for d, whole, _ in stored if whole and d <= drop), default=dt.date.min)
                out[drop][key] = sum(n for d, _, n in stored if start <= d <= drop)
        return out

    def record(self, counts: dict) -> None:
        """Mark drops as completed, with the rows written per table."""
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(c.get("facts"), c.get("errors"), c.get("students"), c.get("tutors"), now, d)
                for d, c in sorted(counts.items())]
        self.write_partitioned(self.spark.createDataFrame(rows, LOADS_SCHEMA), "loads", "drop")


def backfill_facts(sessions: DataFrame, store: SilverStore) -> None:
    """Write the whole fact table by load date: the migration and every daily drop."""
    store.replace_drops(fact_plans.backfill_session_facts(sessions, keep_drop=True), "fct_sessions", FACT_SCHEMA)


def backfill_errors(sessions: DataFrame, store: SilverStore) -> None:
    """Write the error log of every daily drop by load date."""
    store.replace_drops(fact_plans.session_errors(sessions, keep_drop=True), "err_sessions", ERROR_SCHEMA)


def backfill_dimension(changes: DataFrame, store: SilverStore, spec: scd2.DimensionSpec) -> dt.date:
    """Store a dimension's snapshots after the migration and after each drop with changes; return the last date."""
    store.write_snapshot(scd2.init_versions(changes, spec), spec, settings.MIGRATION_DATE)
    drops = scd2.change_drops(changes)
    if drops:
        first = store.snapshot(spec, settings.MIGRATION_DATE)
        store.write_changes(scd2.version_states(first, changes, spec, drops), spec, drops)
    return drops[-1] if drops else settings.MIGRATION_DATE


def summarize_days(facts: DataFrame, store: SilverStore, drops: list[dt.date] | None = None) -> DataFrame:
    """Store summaries of the days that each drop has sessions of; return one summary for each day.

    `facts` carry their `load_date`. With `drops`, only the facts of these are summarized: a drop that adds
    sessions to earlier days adds to these days alone, and loading it again replaces what it added."""
    if drops is not None:
        facts = facts.where(F.col("load_date").isin(*drops))
    store.replace_drops(day_summaries(facts, "load_date"), "day_students", DAY_SCHEMA, drops)
    return merged_summaries(store.read("day_students", DAY_SCHEMA))


def _step(drop: dt.date, name: str, fn):
    try:
        return fn()
    except Exception as exc:
        raise StepFailed(f"load of drop {drop}: step '{name}' failed: {exc}") from exc


def load_migration(raw: RawDrops, store: SilverStore, facts: bool = True) -> None:
    """Migration load: historical facts and the initial dimensions, recorded as the migration drop.

    Without `facts` only the dimensions are loaded, and nothing is recorded."""
    d = settings.MIGRATION_DATE
    if facts:
        _step(d, "withdraw", lambda: store.withdraw([d]))
        _step(d, "facts", lambda: store.replace_drops(
            fact_plans.load_session_history(raw.sessions).withColumn("load_date", F.lit(d)), "fct_sessions", FACT_SCHEMA, [d]))
    _step(d, "init students", lambda: store.write_snapshot(scd2.init_versions(raw.students, scd2.STUDENTS), scd2.STUDENTS, d))
    _step(d, "init tutors", lambda: store.write_snapshot(scd2.init_versions(raw.tutors, scd2.TUTORS), scd2.TUTORS, d))
    if facts:
        _step(d, "lookups", store.write_lookups)
        _step(d, "record", lambda: store.record(store.counts([d])))


def load_books(raw: RawDrops, store: SilverStore, drop: dt.date) -> None:
    """First load of an empty store from a migration drop of whole books, on the drop's own clock."""
    clock = clock_of(drop)
    _step(drop, "create tables", store.create_tables)
    _step(drop, "withdraw", lambda: store.withdraw([drop]))
    facts = fact_plans.load_session_history(raw.sessions, clock).withColumn("load_date", F.lit(drop))
    _step(drop, "facts", lambda: store.replace_drops(facts, "fct_sessions", FACT_SCHEMA, [drop]))
    for spec, people in [(scd2.STUDENTS, raw.students), (scd2.TUTORS, raw.tutors)]:
        _step(drop, f"init {spec.name}", lambda: store.write_snapshot(scd2.init_versions(people, spec, clock), spec, drop))
    _step(drop, "lookups", store.write_lookups)
    _step(drop, "record", lambda: store.record(store.counts([drop])))


def replay_dimensions(raw: RawDrops, store: SilverStore, first: dt.date, through: dt.date) -> None:
    """Bring both dimensions up to `through`, from the last snapshot before the drop `first`.

    Every drop landed since that snapshot is applied, and keeps a dated snapshot of its own. Those after
    `through` that are already stored build on the replayed ones, and are replayed too."""
    landed = raw.drops()
    for spec, changes in [(scd2.STUDENTS, raw.students), (scd2.TUTORS, raw.tutors)]:
        def run(spec=spec, changes=changes):
            before, last = store.last_snapshot(spec, first), store.last_snapshot(spec)
            base = store.snapshot(spec, before) if before else scd2.init_versions(changes, spec)
            drops = [d for d in landed if (before or settings.MIGRATION_DATE) < d <= max(through, last or through)]
            if drops:
                store.write_changes(scd2.version_states(base, changes, spec, drops), spec, drops)
        _step(first, f"{spec.name} expire and insert", run)


def load_drops(raw: RawDrops, store: SilverStore, drops: list[dt.date], errors: bool = True,
               through: dt.date | None = None) -> dict:
    """Silver load of several drops, with the same result as loading them one at a time in order:
    facts and error log per drop on each drop's clock, then the dimensions, replayed from the first
    of these drops through the last one or `through`.

    Each table is written once for the whole range, replacing what was loaded from these drops
    (so partial output of an unfinished run is overwritten, and a corrected drop without errors
    leaves none), and every drop is recorded as completed only after all of its tables are written.
    Stops at the first failed step. Reports don't read the error log; `errors=False` leaves it out."""
    drops = sorted(drops)
    if not drops:
        return {}
    first = drops[0]
    _step(first, "withdraw", lambda: store.withdraw(drops))
    sessions = raw.sessions.where(F.col("ingest_date").isin(*drops))
    _step(first, "facts", lambda: store.replace_drops(
        fact_plans.batch_facts(sessions, keep_drop=True), "fct_sessions", FACT_SCHEMA, drops))
    if errors:
        _step(first, "errors", lambda: store.replace_drops(
            fact_plans.session_errors(sessions, keep_drop=True), "err_sessions", ERROR_SCHEMA, drops))
    replay_dimensions(raw, store, first, through or drops[-1])
    counts = _step(first, "count", lambda: store.counts(drops))
    _step(first, "record", lambda: store.record(counts))
    log.info("loaded %d drops, %s..%s", len(drops), drops[0], drops[-1])
    return counts


def daily_silver_load(raw: RawDrops, store: SilverStore, drop: dt.date) -> dict:
    """One drop's silver load on clock 01:00 of the drop date: facts, error log, then expire and
    insert for students and for tutors. Returns the rows written per table."""
    return load_drops(raw, store, [drop])[drop]


def bootstrap(raw: RawDrops, store: SilverStore, through: dt.date, errors: bool = True) -> list[dt.date]:
    """Initial load: the migration and every drop up to `through`, in one set-based pass."""
    load_migration(raw, store)
    drops = [d for d in raw.drops() if d <= through]
    load_drops(raw, store, drops, errors=errors)
    return drops


def resume_daily_loads(raw: RawDrops, store: SilverStore) -> list[dt.date]:
    """Load every landed drop that isn't completed, also one that earlier loads passed over, and
    replay the dimensions from the first of them. Partial output of an unfinished drop is replaced."""
    done = set(store.completed())
    if settings.MIGRATION_DATE not in done:
        load_migration(raw, store)
    landed = raw.drops()
    todo = [d for d in landed if d not in done]
    load_drops(raw, store, todo, through=max(landed, default=None))
    return todo


def final_facts(store: SilverStore) -> DataFrame:
    return store.facts().select(*fact_plans.FACT_COLUMNS)


def refresh_reports(store: SilverStore, generated_at: dt.datetime | None = None) -> dict:
    """Rebuild both gold reports from the current silver state and replace the stored tables.

    They are stamped with `generated_at`, or else with the time of the refresh."""
    generated_at = generated_at or dt.datetime.now().replace(microsecond=0)
    f = final_facts(store)
    students, tutors = store.dimension(scd2.STUDENTS), store.dimension(scd2.TUTORS)
    out = {}
    for name, df in [("active_students", reports.active_students_report(f, students, tutors, generated_at)),
                     ("monthly_rev", reports.monthly_revenue_report(f, students, tutors))]:
        out[name] = replace_gold(store, name, df).count()
    return out


def replace_gold(store: SilverStore, name: str, report: DataFrame) -> DataFrame:
    """Replace a stored report as a whole, the revenue report by month; return what is stored."""
    path = store.path(f"gold/{name}")
    if name == "monthly_rev":
        report.hint("rebalance", "eomonth").write.mode("overwrite").partitionBy("eomonth").parquet(path)
    else:
        report.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(report.schema).parquet(path).select(*report.columns)


def replace_months(store: SilverStore, report: DataFrame, months: list[dt.date]) -> None:
    """Replace these months of the stored revenue report, also those that `report` has no rows of."""
    name = "gold/monthly_rev"
    store.write_partitioned(report, name, "eomonth")
    kept = {r[0] for r in report.select("eomonth").distinct().collect()}
    for month in sorted(set(months) - kept):  # Hardly ever any.
        store.spark.createDataFrame([], report.schema).drop("eomonth").write.mode("overwrite").parquet(f"{store.path(name)}/eomonth={month}")


def read_gold(store: SilverStore, name: str) -> DataFrame:
    return store.spark.read.parquet(store.path(f"gold/{name}"))
