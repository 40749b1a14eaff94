"""The Gold tables on storage, with replay-safe loads.

Layout under one root folder::

    history/version=<v>/       price history rows appended by load v
                               (rows present before the first load: v = 0)
    quarantine/version=<v>/    landings refused by load v
    current/version=<v>/       current quotes after load v
    change/version=<v>/        percent-change rows after load v
    top_two/version=<v>/       each pair's two newest history rows after load v
    landings/version=<v>/      the landings load v took, by window and landing id
    origins/version=<v>/       which landing each history row of load v came from
    loads/version=<v>/         the delivery windows load v committed, the highest
                               load_seq so far, and the versions whose appended
                               rows make up the tables (written last)

A load never overwrites what readers are reading: snapshot v is written from
snapshot v-1 into its own folder.  The ``loads`` entry is the commit: readers
only see history, quarantine and snapshots of committed versions.  A load
that stopped before its commit is redone under the same version number and
overwrites its own partial folders, so nothing is appended twice; a landing
already committed is skipped by later loads, so replaying a window changes
nothing, and a window may come in several parts.  The small ``top_two`` table
is the state an incremental load needs to recompute percent changes without
reading the whole history.

Merging copies the appended rows of several versions into a new one, which
takes their place in its commit; rewriting does so for all of them and may
correct rows.  Both appear to readers in one step, and change nothing if they
stop halfway.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import history as hist
from quotelake.operators.load import GoldState
from quotelake.schemas import CHANGE, CURRENT, HISTORY, QUARANTINE, column_names

BASE_WINDOW = -1
VERSION = T.StructField("version", T.LongType())
LOADS = T.StructType([T.StructField("batch_id", T.LongType()),
                      T.StructField("max_seq", T.LongType()),
                      T.StructField("pieces", T.ArrayType(T.LongType())), VERSION])
LANDED = T.StructType([T.StructField("batch_id", T.LongType()),
                       T.StructField("landing_id", T.LongType())])
ORIGINS = T.StructType(LANDED.fields + [T.StructField("load_seq", T.LongType())])
TOP_TWO = T.StructType([T.StructField("pair", T.StringType()),
                        T.StructField("load_seq", T.LongType()),
                        T.StructField("price", HISTORY["price"].dataType),
                        T.StructField("extracted_at", T.TimestampType())])


#: The tables that loads append to.
APPENDED = {"history": HISTORY, "quarantine": QUARANTINE, "landings": LANDED, "origins": ORIGINS}
#: The tables that every load writes anew.
SNAPSHOTS = {"current": CURRENT, "change": CHANGE, "top_two": TOP_TWO}


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


@dataclass(frozen=True)
class Head:
    """The newest commit: its version, the highest ``load_seq`` so far, and the
    versions whose appended rows make up the tables, oldest first."""
    version: int
    max_seq: int
    pieces: tuple[int, ...]


@dataclass
class GoldStore:
    spark: SparkSession
    root: str
    _written: set[int] = field(default_factory=set)

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _write_version(self, version: int, **written: DataFrame) -> None:
        """Writes several tables of a version at the same time."""
        self._written.add(version)
        write = lambda item: item[1].write.mode("overwrite").parquet(self._path(f"{item[0]}/version={version}"))
        with ThreadPoolExecutor(len(written)) as pool:
            list(pool.map(write, written.items()))

    def _pieces(self, name: str, versions: tuple[int, ...]) -> DataFrame:
        return self.spark.read.schema(APPENDED[name]).parquet(*(self._path(f"{name}/version={v}") for v in versions))

    def _appended(self, name: str) -> DataFrame:
        """All committed rows of a table that loads append to."""
        return self._pieces(name, self.head().pieces)

    # -- reading ---------------------------------------------------------
    def loads(self) -> DataFrame:
        return self.spark.read.schema(LOADS).parquet(self._path("loads"))

    def head(self) -> Head | None:
        """The newest commit, None before the store is seeded.  One tiny
        aggregate over the commit entries."""
        newest = F.max(F.struct("version", "max_seq", "pieces"))
        try:
            row = self.loads().agg(newest.alias("head")).first()
        except Exception as err:
            if _missing(err):
                return None
            raise
        return None if row is None or row["head"] is None else Head(
            row["head"]["version"], row["head"]["max_seq"], tuple(row["head"]["pieces"]))

    def version(self) -> int | None:
        head = self.head()
        return None if head is None else head.version

    def max_seq(self) -> int:
        head = self.head()
        return 0 if head is None else head.max_seq

    def loaded_windows(self) -> DataFrame:
        return self.loads().select("batch_id").distinct()

    def not_loaded(self, rows: DataFrame) -> DataFrame:
        """The rows whose landing (``batch_id``, ``landing_id``) no committed
        load has taken."""
        ends = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
        taken = self._appended("landings").where(F.col("batch_id").between(*ends))
        return rows.join(taken, ["batch_id", "landing_id"], "left_anti")

    def history(self) -> DataFrame:
        return self._appended("history")

    def quarantine(self) -> DataFrame:
        return self._appended("quarantine")

    def origins(self) -> DataFrame:
        """The landing (``batch_id``, ``landing_id``) of each history row that a
        batch load appended, by ``load_seq``."""
        return self._appended("origins")

    def _snapshot(self, name: str, version: int | None) -> DataFrame:
        v = self.version() if version is None else version
        return self.spark.read.schema(SNAPSHOTS[name]).parquet(self._path(f"{name}/version={v}"))

    def current(self, version: int | None = None) -> DataFrame:
        return self._snapshot("current", version)

    def change(self, version: int | None = None) -> DataFrame:
        return self._snapshot("change", version)

    def top_two(self, version: int | None = None) -> DataFrame:
        return self._snapshot("top_two", version)

    def state(self) -> GoldState:
        return GoldState(history=self.history(), current=self.current(), change=self.change())

    # -- writing ---------------------------------------------------------
    def _tables(self, **rows: DataFrame | None) -> dict[str, DataFrame]:
        """The given tables with their own columns; None stands for no rows."""
        schemas = APPENDED | SNAPSHOTS
        return {name: self.spark.createDataFrame([], schemas[name]) if df is None else df.select(*column_names(schemas[name]))
                for name, df in rows.items()}

    def seed(self, history: DataFrame, current: DataFrame, change: DataFrame) -> None:
        """Version 0: the Gold state that existed before any load."""
        self._write_version(0, **self._tables(
            history=history, current=current, change=change, top_two=hist.last_two(history),
            quarantine=None, landings=None, origins=None))
        top = history.agg(F.max("load_seq")).first()[0] or 0
        self._commit(0, self.spark.createDataFrame([(BASE_WINDOW,)], "batch_id bigint"), int(top), (0,))

    def _commit(self, version: int, windows: DataFrame, max_seq: int, pieces: tuple[int, ...]) -> None:
        (windows.select("batch_id").distinct()
         .withColumn("max_seq", F.lit(max_seq).cast("long"))
         .withColumn("pieces", F.array(*map(F.lit, pieces)).cast("array<long>"))
         .coalesce(1).write.mode("overwrite")
         .parquet(self._path(f"loads/version={version}")))

    def write_history(self, appended: DataFrame) -> DataFrame:
        """Write the next load's history rows and return them as written.
        Readers see them once the load is committed."""
        version = self.version() + 1
        self._write_version(version, **self._tables(history=appended))
        return self._pieces("history", (version,))

    def commit(self, appended: DataFrame | None, quarantined: DataFrame, current: DataFrame,
               change: DataFrame, top_two: DataFrame, windows: DataFrame, max_seq: int,
               origins: DataFrame | None = None) -> int:
        """Write one load's outputs, the commit entry last; returns its
        version.  ``appended`` is None if ``write_history`` has written the
        history rows.  ``windows`` has the ``batch_id`` and, if the load may take
        parts of a window, the ``landing_id`` of each landing.  ``origins`` tells
        which landing each history row came from."""
        head = self.head()
        version = head.version + 1
        history = {} if appended is None else {"history": appended}
        self._write_version(version, **self._tables(
            **history, quarantine=quarantined, current=current, change=change, top_two=top_two, origins=origins,
            landings=windows if "landing_id" in windows.columns else None))
        self._commit(version, windows, max_seq, (*head.pieces, version))
        return version

    def append_history(self, appended: DataFrame, windows: DataFrame, max_seq: int) -> int:
        """Commit a history-only load: new history rows, with current quotes and
        changes carried over as they are."""
        top_two = hist.last_two(self.top_two().unionByName(appended.select(*column_names(TOP_TWO))))
        return self.commit(appended, self.spark.createDataFrame([], QUARANTINE), self.current(), self.change(),
                           top_two, windows, max_seq)

    def rewrite(self, history: DataFrame, change: DataFrame) -> int:
        """Replace the stored history and change table; returns the version
        that readers switch to.  ``history`` holds some of the stored rows."""
        head = self.head()
        version = head.version + 1
        self._write_version(version, **self._tables(history=history))
        written = self._pieces("history", (version,))
        self._write_version(version, **self._tables(
            change=change, current=self.current(), top_two=hist.last_two(written), quarantine=self.quarantine(),
            landings=self._appended("landings"), origins=self.origins().join(written, "load_seq", "left_semi")))
        self._commit(version, self.loaded_windows(), head.max_seq, (version,))
        return version

    def merge(self) -> int:
        """Merge the newest pieces as long as the one before them is at most
        twice as large.  So the number of pieces grows with the logarithm of the
        rows, and so does how often a row is copied.  Returns the version."""
        head = self.head()
        sizes = [self._pieces("history", (v,)).count() for v in head.pieces]
        first = len(sizes) - 1
        while first > 0 and sizes[first - 1] <= 2 * sum(sizes[first:]):
            first -= 1
        merged, version = head.pieces[first:], head.version + 1
        if len(merged) < 2:
            return head.version
        self._write_version(version, **{name: self._pieces(name, merged) for name in APPENDED},
                            **self._tables(current=self.current(), change=self.change(), top_two=self.top_two()))
        kept = head.pieces[:first]
        windows = self.loads().where(~F.col("version").isin(*kept)) if kept else self.loads()
        self._commit(version, windows, head.max_seq, (*kept, version))
        return version

    def remove_replaced(self, still_read: Head) -> list[int]:
        """Remove the versions written through this object that neither the
        newest commit nor ``still_read``, the oldest that readers may still use,
        has any need for; returns them."""
        needed = {v for head in (self.head(), still_read) for v in (head.version, *head.pieces)}
        gone = sorted(v for v in self._written - needed if v < still_read.version)
        jvm = self.spark._jvm
        for version in gone:
            for name in ("loads", *APPENDED, *SNAPSHOTS):
                path = jvm.org.apache.hadoop.fs.Path(self._path(f"{name}/version={version}"))
                path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            self._written.discard(version)
        return gone
