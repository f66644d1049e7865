"""Mart storage on plain Parquet: immutable snapshots published by one commit record.

Without a table format, a Parquet folder cannot be merged into or overwritten while it
is read. Each refresh therefore writes its new tables into a fresh snapshot folder and
then publishes them all at once by writing one small commit record that names them.
Readers resolve the latest record, so they see either the old tables or the new ones,
never a mix; a job stopped before its commit leaves an unreferenced folder and no
visible change. Nothing is ever deleted.

Layout under a root:
    <root>/snapshots/<seq>-<id>/<table>/      Parquet (ZSTD) folders
    <root>/_commits/<seq>-<id>/               one JSON record per published state
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from ..session import checkpoint_dir

STORE_MART = "store_mart"
PRODUCT_MART = "product_mart"
COUNT_CALENDAR = "count_calendar"
PRODUCT_FLAGS = "product_flags"
REFRESH_OUTCOMES = "refresh_outcomes"
MARTS = (STORE_MART, PRODUCT_MART)

STORE_BUCKETS = 10
PRODUCT_BUCKETS = 16
BUCKET_COLUMNS = ("store_bucket", "product_bucket")
DEFAULT_ROWS_PER_FILE = 1_000_000
# Rows of a bucket pair are counted, and numbered, in so many parts.
_COUNTED_PARTS = 64

_COMMIT_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("snapshot", StringType()),
        StructField("tables", StringType()),
        StructField("as_of", StringType()),
        StructField("mode", StringType()),
        StructField("committed_at", StringType()),
    ]
)


def with_buckets(df: DataFrame, store_buckets: int = STORE_BUCKETS, product_buckets: int = PRODUCT_BUCKETS) -> DataFrame:
    """Add store_bucket and product_bucket: independent hashes of the two keys."""
    return df.withColumns(
        {
            "store_bucket": F.pmod(F.xxhash64("store_id"), F.lit(store_buckets)).cast("int"),
            "product_bucket": F.pmod(F.xxhash64("product_id"), F.lit(product_buckets)).cast("int"),
        }
    )


def _file_tasks(df: DataFrame, rows_per_file: int) -> tuple[DataFrame, int]:
    """Add `_file`, the number of the output file a row belongs to, and tell how many there are.

    A bucket pair of n rows gets ceil(n / rows_per_file) files of nearly equal size. Rows are
    dealt out in the order of a hash of all their columns, so a single store or product that
    fills a pair is spread over all of the pair's files, and a task that runs again deals
    its rows as before. Only the counts, at most one row per pair and part, are collected.
    """
    df = df.withColumn("_pair", F.col("store_bucket") * PRODUCT_BUCKETS + F.col("product_bucket"))
    df = df.withColumn("_hash", F.xxhash64(*[f"`{c}`" for c in df.columns]))
    df = df.withColumn("_part", F.pmod("_hash", F.lit(_COUNTED_PARTS)).cast("int"))
    counts = sorted(df.groupBy("_pair", "_part").count().collect())
    totals: dict[int, int] = {}
    for pair, _, n in counts:
        totals[pair] = totals.get(pair, 0) + n
    first_file, n_files = {}, 0
    for pair, total in totals.items():
        first_file[pair] = n_files
        n_files += -(-total // rows_per_file)
    starts, before = [], dict.fromkeys(totals, 0)
    for pair, part, n in counts:
        size = -(-totals[pair] // -(-totals[pair] // rows_per_file))
        starts.append((pair, part, first_file[pair], size, before[pair]))
        before[pair] += n
    places = df.sparkSession.createDataFrame(starts, "_pair int, _part int, _first int, _size long, _before long")
    df = df.join(F.broadcast(places), ["_pair", "_part"])
    if n_files == len(totals):
        file = F.col("_first")
    else:
        rank = F.row_number().over(Window.partitionBy("_pair", "_part").orderBy("_hash")) - 1
        file = (F.col("_first") + F.floor((F.col("_before") + rank) / F.col("_size"))).cast("int")
    return df.withColumn("_file", file).drop("_pair", "_part", "_hash", "_first", "_size", "_before"), max(1, n_files)


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    bucketed: bool = False,
    cluster_by: tuple[str, ...] = (),
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> None:
    """Write ZSTD Parquet, a new folder only.

    With `bucketed`, there is a folder per pair of bucket columns. One with n rows gets
    ceil(n / rows_per_file) files, each written by a task of its own. The rows are kept
    while they are counted and written, so they are computed once.
    Otherwise rows are rebalanced on `cluster_by` (adaptive execution sizes the
    output files) and sorted within each file, so readers can skip files by key.
    """
    options = {"compression": "zstd", "maxRecordsPerFile": rows_per_file}
    if bucketed:
        kept = df.select("*").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dealt, n_files = _file_tasks(kept, rows_per_file)
            # Rows go to the task numbered like their file: no two files share one, as hashing
            # would have it, and adaptive execution does not merge them.
            shaped = dealt.repartitionById(n_files, F.col("_file")).drop("_file")
            shaped.write.mode("errorifexists").options(**options).partitionBy(*BUCKET_COLUMNS).parquet(path)
        finally:
            kept.unpersist()
        return
    if cluster_by:
        df = df.hint("rebalance", *cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode("errorifexists").options(**options).parquet(path)


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for `name` under the session's shared checkpoint folder.

    On a cluster the checkpoint folder must be set (it is shared by all executors). A
    local session without one gets a temporary folder, as in tests.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running writer jobs")
        import tempfile

        base = tempfile.mkdtemp(prefix="shrinklens-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Commit:
    seq: int
    snapshot: str
    tables: dict
    as_of: str | None
    mode: str | None


class MartStore:
    """The published tables of one shrinkage deployment, under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Reading -------------------------------------------------------------------------
    def current(self) -> Commit | None:
        """The latest commit, or None when nothing was ever published.

        Records are in folders named by their number, so only the last one is read.
        """
        records = self.spark.read.schema(_COMMIT_SCHEMA)
        try:
            files = records.json(f"{self.root}/_commits/*").inputFiles()
        except AnalysisException:
            return None
        if not files:
            return None
        r = records.json(max(files, key=lambda file: file.rsplit("/", 2)[1])).first()
        return Commit(r.seq, r.snapshot, json.loads(r.tables), r.as_of, r.mode)

    def path(self, table: str, commit: Commit | None = None) -> str | None:
        commit = commit or self.current()
        return None if commit is None else commit.tables.get(table)

    def _readable(self, path: str | None) -> bool:
        if not path:
            return False
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException:
            return False

    def has_marts(self, commit: Commit | None = None) -> bool:
        """Both marts are published and readable (in `commit`, default the current one)."""
        commit = commit or self.current()
        return commit is not None and all(self._readable(commit.tables.get(t)) for t in MARTS)

    def read(self, table: str, commit: Commit | None = None) -> DataFrame:
        path = self.path(table, commit)
        if path is None:
            raise FileNotFoundError(f"{table} is not published under {self.root}")
        return self.spark.read.parquet(path)

    # Writing -------------------------------------------------------------------------
    def new_snapshot(self, base: Commit | None = None) -> "Snapshot":
        """A new snapshot folder following `base` (default: the current commit)."""
        current = base or self.current()
        seq = 1 if current is None else current.seq + 1
        return Snapshot(self, seq, f"{seq:012d}-{uuid.uuid4().hex[:12]}")

    def publish(
        self,
        snapshot: "Snapshot",
        tables: dict[str, str],
        *,
        as_of=None,
        mode: str | None = None,
        base: Commit | None = None,
        drop: tuple[str, ...] = (),
    ) -> Commit:
        """Make `tables` (name -> folder) the current state in one step.

        Tables not named keep their folder of `base` (default: the current commit), except
        those listed in `drop`, which leave the published state (their files stay). The
        record is a single small file, written through Spark's commit protocol into a
        new folder.
        """
        current = base or self.current()
        merged = {k: v for k, v in (current.tables if current else {}).items() if k not in drop}
        merged.update(tables)
        record = {
            "seq": snapshot.seq,
            "snapshot": snapshot.name,
            "tables": json.dumps(merged, sort_keys=True),
            "as_of": None if as_of is None else str(as_of),
            "mode": mode,
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        }
        (
            self.spark.createDataFrame([record], _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/_commits/{snapshot.name}")
        )
        return Commit(snapshot.seq, snapshot.name, merged, record["as_of"], mode)

    def replace_table(
        self,
        table: str,
        df: DataFrame,
        *,
        rows_per_file: int = DEFAULT_ROWS_PER_FILE,
        as_of=None,
        mode: str | None = None,
    ) -> Commit:
        """Write `df` as the new content of one table and publish it in one step."""
        base = self.current()
        snap = self.new_snapshot(base)
        path = snap.write(table, df, rows_per_file=rows_per_file)
        return self.publish(snap, {table: path}, as_of=as_of, mode=mode, base=base)

    def compact(self, table: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> Commit:
        """Rewrite a published table into few large files, rows and layout unchanged."""
        return self.replace_table(table, self.read(table), rows_per_file=rows_per_file, mode="compact")


@dataclass(frozen=True)
class Snapshot:
    store: MartStore
    seq: int
    name: str

    def table_path(self, table: str) -> str:
        return f"{self.store.root}/snapshots/{self.name}/{table}"

    def write(self, table: str, df: DataFrame, *, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> str:
        """Write one table of this snapshot with the layout the table calls for."""
        path = self.table_path(table)
        if table == PRODUCT_MART:
            if not set(BUCKET_COLUMNS) <= set(df.columns):
                df = with_buckets(df)
            write_parquet(df, path, bucketed=True, rows_per_file=rows_per_file)
        elif table == STORE_MART:
            write_parquet(df, path, cluster_by=("store_id",), rows_per_file=rows_per_file)
        else:
            write_parquet(df, path, rows_per_file=rows_per_file)
        return path

