"""Where the trip tables live and how they are written.

A warehouse is one folder on a file system every executor can reach, holding
three layers:

* ``raw/yellow_taxi_trips``: the append-only raw table, partitioned by load batch
  (``load_batch=<stamp>``) and pickup month, so that lookups read only the months
  and batches they need. Batches are written with dynamic partition overwrite:
  a load that dies part-way is put right by a rerun with the same stamp, which
  replaces its own partitions. The table schema is kept beside the
  data in ``_schema`` so that an empty table still has one, and raw rows
  kept elsewhere can be adopted in place (``_attached``).
* ``staging/trips``: typed staging rows partitioned by pickup month and load. A full
  build is a new version beside the old one; a merge rewrites only the partitions
  that hold a trip it changes. Corrections that contradict each other are kept beside
  it, in ``staging/trips_quarantined``.
* ``final``: the database holding the published views, plus stored summaries
  kept as numbered versions of which the newest committed one is current, so
  a replacement becomes visible all at once.

Nothing here moves trip rows through the driver; the driver only lists folders
and reads schemas.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import schema as S
from meterflow.functions import month_start
from meterflow.operators.merge import newer_than
from meterflow.session import new_run_dir

BATCH_COLUMN = "load_batch"
UNSTAMPED_BATCH = "unstamped"
PICKUP_MONTH = S.STAGING_PARTITION
LOAD_COLUMN = "load"
FINAL_DATABASE = "final"


#: Bytes of raw files that a stream takes at a time.
STREAMED_BYTES = 64 << 30
#: Loads whose names start so hold the merged files of others.
COMPACTED = "compacted-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a hidden name, then renamed."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """The number of files in a folder and below it, and their total size."""
    fs, p = _fs(spark, path)
    found = fs.getContentSummary(p)
    return found.getFileCount(), found.getLength()


def delete_dir(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the calling job has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


class MetadataLog:
    """Numbered JSON documents; the highest number is current.

    Table metadata (a schema, a list of adopted paths) is a few hundred
    bytes, so it is written from the driver through the file system API.
    Each version appears atomically by rename and is never rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        return sorted(int(m.group(1)) for n in list_files(self.spark, self.root) if (m := re.fullmatch(r"v(\d+)\.json", n)))

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self):
        versions = self._versions()
        if not versions:
            return None
        return json.loads(read_text(self.spark, f"{self.root}/v{versions[-1]:010d}.json"))

    def write(self, document) -> None:
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        write_text(self.spark, f"{self.root}/v{nxt:010d}.json", json.dumps(document))


class HiddenLoads:
    """Load stamps whose rows are stored but not part of a table.

    A load can so be written in full and then take another's place at once: one
    small file, put in place by a rename, shows the new and hides the old.
    """

    def __init__(self, spark: SparkSession, root: str, stamp_col: str):
        self.log = MetadataLog(spark, f"{root}/_hidden")
        self.stamp_col = stamp_col

    def stamps(self) -> list[dt.datetime]:
        return [dt.datetime.fromisoformat(s) for s in self.log.read() or []]

    def change(self, show: dt.datetime | None = None, hide: dt.datetime | None = None) -> None:
        stamps = {*self.stamps(), hide} - {show, None}
        self.log.write(sorted(s.isoformat() for s in stamps))

    def condition(self) -> str:
        """SQL that the table's own rows satisfy."""
        shown = [f"`{self.stamp_col}` <> TIMESTAMP_NTZ '{s.isoformat(sep=' ')}'" for s in self.stamps()]
        return f"(`{self.stamp_col}` IS NULL OR ({' AND '.join(shown)}))" if shown else "TRUE"


def batch_label(stamp: F.Column) -> F.Column:
    """Partition label of a load batch: its stamp as text, or 'unstamped'.

    Built from the calendar fields, which ignore the session time zone
    (``date_format`` would shift a zone-less time inside a daylight-saving gap).
    """
    text = F.format_string(
        "%04d%02d%02dT%02d%02d%02d",
        F.year(stamp), F.month(stamp), F.dayofmonth(stamp), F.hour(stamp), F.minute(stamp), F.second(stamp),
    )
    return F.when(stamp.isNull(), F.lit(UNSTAMPED_BATCH)).otherwise(text)


def batch_label_of(stamp) -> str:
    """Partition label of a batch stamped with a Python datetime (or None)."""
    return UNSTAMPED_BATCH if stamp is None else stamp.strftime("%Y%m%dT%H%M%S")


class VersionedStore:
    """A small table replaced as a whole: numbered versions, newest committed wins.

    Spark writes ``_SUCCESS`` only after a job has committed all its files, so
    a version without it is an interrupted write and is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            m = re.fullmatch(r"v=(\d+)", name)
            if m and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _all_numbers(self) -> list[int]:
        return [int(m.group(1)) for n in list_dirs(self.spark, self.root) if (m := re.fullmatch(r"v=(\d+)", n))]

    def current_path(self) -> str | None:
        versions = self._committed()
        return f"{self.root}/v={versions[-1]:010d}" if versions else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its folder."""
        numbers = self._all_numbers()
        nxt = (max(numbers) + 1) if numbers else 1
        path = f"{self.root}/v={nxt:010d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)


class RawTable:
    """The append-only raw trip table, one partition per load batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schema_log = MetadataLog(spark, f"{self.root}/_schema")
        self._attached_log = MetadataLog(spark, f"{self.root}/_attached")
        self.loads = MetadataLog(spark, f"{self.root}/_loads")
        self.arrivals = MetadataLog(spark, f"{self.root}/_arrivals")
        self.hidden = HiddenLoads(spark, self.root, S.LOAD_STAMP)
        # Table metadata read once per instance and refreshed on its own writes.
        self._schema_cache: T.StructType | None = None
        self._attached_cache: list[dict] | None = None

    def exists(self) -> bool:
        return self._schema_cache is not None or self._schema_log.exists()

    def schema(self) -> T.StructType:
        if self._schema_cache is None:
            self._schema_cache = T.StructType.fromJson(self._schema_log.read())
        return self._schema_cache

    def create_if_absent(self, schema: T.StructType) -> bool:
        """Create the empty table with ``schema`` unless it exists; True if created."""
        if self.exists():
            return False
        self._schema_log.write(schema.jsonValue())
        self._schema_cache = schema
        return True

    def add_column_if_absent(self, name: str, data_type: T.DataType) -> bool:
        """Add a column that older batches read as NULL; True if added."""
        current = self.schema()
        if any(f.name == name for f in current.fields):
            return False
        widened = T.StructType(list(current.fields) + [T.StructField(name, data_type, True)])
        self._schema_log.write(widened.jsonValue())
        self._schema_cache = widened
        return True

    def attach(self, path: str) -> None:
        """Adopt existing raw rows at ``path`` in place, without copying them.

        The rows become part of every read of the table (as loaded before
        this table's own batches); they are never rewritten. Their newest load
        stamp is read once here and kept in the table metadata, so later loads
        check their stamp without scanning the adopted rows.
        """
        adopted = self._conformed(path, self.schema())
        newest = adopted.agg(F.max(S.LOAD_STAMP).alias("m")).first()["m"] if S.LOAD_STAMP in adopted.columns else None
        entries = self._attached_entries() + [{"path": path, "newest": None if newest is None else newest.isoformat()}]
        self._attached_log.write(entries)
        self._attached_cache = entries

    def _attached_entries(self) -> list[dict]:
        if self._attached_cache is None:
            self._attached_cache = list(self._attached_log.read() or [])
        return list(self._attached_cache)

    def attached(self) -> list[str]:
        return [e["path"] for e in self._attached_entries()]

    def newest_stamp(self, exclude_batch: str | None = None):
        """Newest load stamp in the table, from metadata only (None when unstamped).

        Own batches carry their stamp in the partition name (whole seconds);
        adopted rows carry the newest stamp recorded when they were attached.
        """
        stamps = [dt.datetime.fromisoformat(e["newest"]) for e in self._attached_entries() if e.get("newest")]
        for label in self.batches():
            if label in (UNSTAMPED_BATCH, exclude_batch):
                continue
            stamps.append(dt.datetime.strptime(label, "%Y%m%dT%H%M%S"))
        return max(stamps) if stamps else None

    def _conformed(self, path: str, table_schema: T.StructType) -> DataFrame:
        adopted = self.spark.read.parquet(path)
        have = {c.lower(): c for c in adopted.columns}
        cols = [
            (F.col(f"`{have[f.name.lower()]}`").cast(f.dataType) if f.name.lower() in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in table_schema.fields
        ]
        return adopted.select(*cols)

    def _stored_schema(self) -> T.StructType:
        partitions = [T.StructField(BATCH_COLUMN, T.StringType(), True), T.StructField(PICKUP_MONTH, T.DateType(), True)]
        return T.StructType(list(self.schema().fields) + partitions)

    def read(
        self, exclude_batch: str | None = None, after: dt.datetime | None = None, months: list[dt.date] | None = None
    ) -> DataFrame:
        """Committed rows in table columns; by default all of them.

        ``exclude_batch`` leaves out one batch. ``after`` keeps rows stamped later,
        and reads no other batch. ``months`` reads only those pickup months, and
        trips without a pickup, of the table's own batches; adopted rows are not
        split by month and come whole.
        """
        table_schema = self.schema()
        df = self.spark.read.schema(self._stored_schema()).parquet(self.root)
        adopted = self._attached_entries()
        if exclude_batch is not None:
            df = df.filter(F.col(BATCH_COLUMN) != F.lit(exclude_batch))
        if months is not None:
            df = df.filter(F.col(PICKUP_MONTH).isNull() | F.col(PICKUP_MONTH).isin(months))
        if after is not None:
            # Stamps are whole seconds, and their labels sort as they do.
            df = df.filter((F.col(BATCH_COLUMN) > batch_label_of(after)) & (F.col(BATCH_COLUMN) != UNSTAMPED_BATCH))
            adopted = [e for e in adopted if e.get("newest") and dt.datetime.fromisoformat(e["newest"]) > after]
        df = df.select(*table_schema.fieldNames())
        for entry in adopted:
            df = self._conformed(entry["path"], table_schema).unionByName(df)
        if S.LOAD_STAMP in table_schema.fieldNames():
            df = df.filter(self.hidden.condition())
        return df if after is None else newer_than(df, S.LOAD_STAMP, after)

    def batch(self, stamp: dt.datetime) -> DataFrame:
        """The rows that the load with this stamp wrote, hidden or not; no other batch is read."""
        rows = self.spark.read.schema(self._stored_schema()).parquet(self.root)
        return rows.filter(F.col(BATCH_COLUMN) == batch_label_of(stamp)).select(*self.schema().fieldNames())

    def batches(self) -> list[str]:
        return [n.split("=", 1)[1] for n in list_dirs(self.spark, self.root) if n.startswith(f"{BATCH_COLUMN}=")]

    def write_batches(self, df: DataFrame, label: F.Column | str) -> None:
        """Write rows as whole batches, replacing any earlier copy of those batches.

        Dynamic partition overwrite stages the files and moves each batch
        folder into place only when the job commits. Values take the table's types.
        """
        lab = F.lit(label) if isinstance(label, str) else label
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema().fields])
        (
            out.withColumns({BATCH_COLUMN: lab, PICKUP_MONTH: month_start("tpep_pickup_datetime")})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN, PICKUP_MONTH)
            .parquet(self.root)
        )

    def seed(self, rows: DataFrame, in_load_order: bool = False) -> None:
        """Create the table from existing raw rows, one batch per load stamp.

        With ``in_load_order`` each batch is written by its own job, oldest
        stamp first (unstamped rows before all), so that readers following
        the table as a stream of files see the batches in the order they were
        loaded.
        """
        self.create_if_absent(S.RAW_SCHEMA)
        rows = rows.select(*S.RAW_COLUMNS)
        if not in_load_order:
            self.write_batches(rows, batch_label(F.col(S.LOAD_STAMP)))
            return
        stamps = [r[0] for r in rows.select(S.LOAD_STAMP).distinct().collect()]
        for stamp in sorted(stamps, key=lambda v: (v is not None, v)):
            cond = F.col(S.LOAD_STAMP).isNull() if stamp is None else (F.col(S.LOAD_STAMP) == F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"))
            self.write_batches(rows.filter(cond), batch_label_of(stamp))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """The table as a stream of appended rows, in table columns.

        Every committed batch file is delivered once. A micro-batch takes about
        ``STREAMED_BYTES`` of files, however small they are, or ``files_per_batch`` files if given.
        """
        reader = self.spark.readStream.schema(self._stored_schema())
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", STREAMED_BYTES)
        return reader.parquet(self.root).select(*self.schema().fieldNames())


class CompactedLoads:
    """Which parts of a staging build (a month of a load) were merged into others, and into which.

    Merged files are a load of their own, unseen until it is listed here together with the parts
    it replaces. That is one small file, put in place by a rename. The replaced files stay on
    disk, for queries under way and for views published before.
    """

    def __init__(self, spark: SparkSession, build: str):
        self.log = MetadataLog(spark, f"{build}/_compacted")

    def _state(self) -> dict:
        return self.log.read() or {"loads": [], "replaced": []}

    def replace(self, parts: list[tuple[str, str]], load: str) -> None:
        state = self._state()
        self.log.write({"loads": [*state["loads"], load], "replaced": [*state["replaced"], *("/".join(part) for part in parts)]})

    def left_out(self, parts: list[tuple[str, str]]) -> set[tuple[str, str]]:
        """Those of ``parts`` that lie in the build's folder but don't belong to the table."""
        state = self._state()
        replaced, loads = set(state["replaced"]), set(state["loads"])
        return {(m, load) for m, load in parts if f"{m}/{load}" in replaced or (load.startswith(COMPACTED) and load not in loads)}

    def condition(self) -> str:
        """SQL over the partition columns that the table's own parts satisfy."""
        state = self._state()
        quoted = lambda names: ", ".join(f"'{n}'" for n in names)
        shown = f"NOT startswith({LOAD_COLUMN}, '{COMPACTED}')"
        if not state["loads"]:
            return shown
        part = f"concat_ws('/', CAST({PICKUP_MONTH} AS STRING), {LOAD_COLUMN})"
        return f"({shown} OR {LOAD_COLUMN} IN ({quoted(state['loads'])})) AND {part} NOT IN ({quoted(state['replaced'])})"


class StagingTable:
    """Typed staging rows, partitioned by the first day of the pickup month and by load.

    Each load has partitions of its own, so writing it again replaces exactly
    what it wrote before.
    """

    STORED = T.StructType(
        [*S.STAGING_SCHEMA.fields, T.StructField(PICKUP_MONTH, T.DateType(), True), T.StructField(LOAD_COLUMN, T.StringType(), True)]
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.builds = VersionedStore(spark, self.root)
        self.runs = MetadataLog(spark, f"{self.root}/_runs")
        self.hidden = HiddenLoads(spark, self.root, "_etl_extract_dt")

    def exists(self) -> bool:
        return self.builds.exists()

    def path(self) -> str:
        """The folder of the current build; an empty one is made if there is none."""
        return self.builds.current_path() or self.replace(self.read(with_partition=True))

    def read(self, with_partition: bool = False, with_hidden: bool = False) -> DataFrame:
        if self.exists():
            df = self.builds.read(self.STORED).filter(CompactedLoads(self.spark, self.builds.current_path()).condition())
            df = df if with_hidden else df.filter(self.hidden.condition())
        else:
            df = self.spark.createDataFrame([], self.STORED)
        return df if with_partition else df.select(*S.STAGING_COLUMNS)

    def replace(self, staged_with_month: DataFrame) -> str:
        """Full build: the table becomes exactly these rows, once all are written.

        Until then, and if the build fails, readers see the table as it was.
        Earlier builds stay on disk.
        """
        rows = staged_with_month.select(*S.STAGING_COLUMNS, PICKUP_MONTH).withColumn(LOAD_COLUMN, F.lit("build"))
        return self.builds.write(rows, [PICKUP_MONTH, LOAD_COLUMN])

    def put(self, rows: DataFrame) -> None:
        """Replace the partitions (month and load) that ``rows`` name, leaving the others."""
        (
            rows.select(*self.STORED.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PICKUP_MONTH, LOAD_COLUMN)
            .parquet(self.path())
        )

    def quarantine(self, rows: DataFrame) -> None:
        """Keep rows that could not be merged, by month and load; safe to repeat."""
        (
            rows.select(*self.STORED.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PICKUP_MONTH, LOAD_COLUMN)
            .parquet(f"{self.root}_quarantined")
        )

    def quarantined(self) -> DataFrame:
        """Rows that merges left out because they contradicted each other."""
        if not path_exists(self.spark, f"{self.root}_quarantined"):
            return self.spark.createDataFrame([], S.STAGING_SCHEMA)
        return self.spark.read.schema(self.STORED).parquet(f"{self.root}_quarantined").select(*S.STAGING_COLUMNS)

    def condition(self) -> str:
        """SQL that the table's own rows satisfy among all that lie in its folder."""
        return f"{CompactedLoads(self.spark, self.path()).condition()} AND {self.hidden.condition()}"

    def parts(self) -> dict[tuple[str, str], tuple[int, int]]:
        """Data files and bytes of each part (pickup month and load) of the table."""
        root = self.path()
        months = [n.split("=", 1)[1] for n in list_dirs(self.spark, root) if n.startswith(f"{PICKUP_MONTH}=")]
        found = [(m, n.split("=", 1)[1]) for m in months for n in list_dirs(self.spark, f"{root}/{PICKUP_MONTH}={m}")]
        left_out = CompactedLoads(self.spark, root).left_out(found)
        folder = lambda m, load: f"{root}/{PICKUP_MONTH}={m}/{LOAD_COLUMN}={load}"
        return {part: files_and_bytes(self.spark, folder(*part)) for part in found if part not in left_out}

    def keep_schema(self) -> str:
        """The current build's folder, with an empty typed file in it if it holds no rows.

        Readers that take the columns from the files can then read it.
        """
        path = self.path()
        if not list_dirs(self.spark, path):
            empty = self.spark.createDataFrame([], S.STAGING_SCHEMA)
            empty.write.parquet(f"{path}/{PICKUP_MONTH}=__HIVE_DEFAULT_PARTITION__/{LOAD_COLUMN}=none")
        return path


class Warehouse:
    """The three layers of one deployment under a single root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawTable(spark, f"{self.root}/raw/yellow_taxi_trips")
        self.staging = StagingTable(spark, f"{self.root}/staging/trips")
        self.checks = MetadataLog(spark, f"{self.root}/final/_checks")
        self.history = MetadataLog(spark, f"{self.root}/final/_history")
        self.reloads = MetadataLog(spark, f"{self.root}/final/_reloads")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """A new, empty warehouse in the cluster's shared folder."""
        return cls(spark, new_run_dir(spark, label))

    def scratch(self, name: str) -> str:
        """A folder for intermediate results of this warehouse's jobs."""
        return f"{self.root}/_work/{name}"

    def store(self, layer: str, name: str) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.root}/{layer}/{name}")

    def final_location(self) -> str:
        return f"{self.root}/final"
