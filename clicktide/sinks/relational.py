"""Keyed relational tables with atomic writes.

Executors load a staging table in parallel, and a single database transaction then moves its rows into the target
table. A task that is retried after executor loss only leaves duplicates in the staging table.

Databases reject or shift some timestamps that a message can contain, such as the end of the year 9999. Rows with
out-of-range timestamps go to an overflow table, ``<name>_far``, in the same transaction. That table stores
timestamps as integers and is created on demand.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.runtime import is_local_mode, kept
from clicktide.sinks.database import Database, embedded_database
from clicktide.sinks.layouts import Field, TableLayout
from clicktide.sinks.preflight import UnfitTableError, table_faults

JDBC_URL_SETTING = "spark.clicktide.jdbc.url"
DEFAULT_WRITERS = 4
JDBC_BATCH_SIZE = 10_000
# IDs generated in the overflow table start above this value, to avoid collisions with the main table.
HIGH_ID_BASE = 2**62


@dataclass
class RelationalTable:
    """A database table that is read and written over at most ``writers`` concurrent connections.

    An existing table is validated before the first write, and rejected if :meth:`faults` reports any errors.
    """

    database: Database
    name: str
    layout: TableLayout
    writers: int = DEFAULT_WRITERS
    _is_fit: bool = field(default=False, init=False, repr=False, compare=False)

    @property
    def _quoted(self) -> str:
        return self.database.dialect.quote(self.name)

    @property
    def _far(self) -> "RelationalTable":
        return RelationalTable(
            self.database,
            f"{self.name}_far",
            self.layout.with_integer_times(),
            self.writers,
        )

    def create_if_missing(self, last_id: int = 0) -> "RelationalTable":
        """Create the table with its key if it does not exist, and return it. Generated IDs start after ``last_id``."""
        dialect = self.database.dialect
        if not self.database.has_table(self.name):
            self.database.execute(
                dialect.create_table(self._quoted, self.layout),
                *dialect.index_for_readers(
                    self._quoted, dialect.quote(f"{self.name}_split"), self.layout
                ),
                *(
                    dialect.continue_ids(self._quoted, last_id)
                    if last_id and self.layout.audited
                    else ()
                ),
            )
            self._is_fit = True
        return self

    def faults(self) -> list[str]:
        """Return schema problems that could make the existing table reject or overwrite rows; empty if valid."""
        return table_faults(self.database, self.name, self.layout)

    def _read(self, source: str, **options) -> DataFrame:
        reader = self.database.spark.read.format("jdbc").options(
            **self.database.options
        )
        df = reader.load(
            url=self.database.url, dbtable=source, fetchsize=JDBC_BATCH_SIZE, **options
        )
        return df.select(*(column.name for column in self.layout.fields))

    def _in_ranges(self) -> DataFrame:
        column = self.database.dialect.quote(self.layout.split_by)
        low, high = (
            self.database.text(f"SELECT {agg}({column}) FROM {self._quoted}")
            for agg in ("MIN", "MAX")
        )
        bounds = {"lowerBound": low, "upperBound": high, "numPartitions": self.writers}
        return self._read(
            self._quoted,
            **(
                {"partitionColumn": self.layout.split_by, **bounds}
                if low != high
                else {}
            ),
        )

    def _from_both(
        self, read_fn: Callable[["RelationalTable"], DataFrame]
    ) -> DataFrame:
        if not self.database.has_table(self._far.name):
            return read_fn(self)
        return read_fn(self).unionByName(
            read_fn(self._far).withColumns(self.layout.integers_to_times())
        )

    def read(self) -> DataFrame:
        """Read the table lazily, as of each action. Filters and projections are pushed down to the database."""
        return self._from_both(RelationalTable._in_ranges)

    def first_rows(self, order: Mapping[str, str], limit: int) -> DataFrame:
        """Return the top ``limit`` rows by ``order``. The limit runs in the database; Spark would fetch all rows."""

        def read_top_n(table: RelationalTable) -> DataFrame:
            return table._read(
                f"({table.database.dialect.first_rows(table._quoted, order, limit)}) picked"
            )

        return (
            self._from_both(read_top_n)
            .sort(*order, ascending=[v == "ASC" for v in order.values()])
            .limit(limit)
        )

    def append(self, df: DataFrame) -> None:
        """Insert all rows, or none on a key conflict. Any ``id`` and audit timestamps in ``df`` are preserved."""
        dialect = self.database.dialect
        has_ids = self.layout.audited and "id" in df.columns
        self._write(df, has_ids, dialect.append)
        if has_ids:
            self.database.execute(*dialect.continue_ids(self._quoted, self._last_id()))

    def _last_id(self) -> int:
        column = self.database.dialect.quote("id")
        queries = [f"SELECT MAX({column}) FROM {self._quoted}"]
        if self.database.has_table(self._far.name):
            queries.append(
                f"SELECT MAX({column}) FROM {self._far._quoted} WHERE {column} < {HIGH_ID_BASE}"
            )
        return max(map(self.database.number, queries))

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update the measures of existing ones. ``df`` must have unique keys.

        An existing row keeps its ``id`` and ``created_at``, and ``updated_at`` changes only when a measure does,
        so the upsert is idempotent.
        """
        self._write(
            df,
            False,
            lambda table, staging, layout, _: self.database.dialect.upsert(
                table, staging, layout
            ),
        )

    def _fields(self, has_ids: bool) -> tuple[Field, ...]:
        return self.layout.fields if has_ids else self.layout.data_fields

    def _write(
        self, df: DataFrame, has_ids: bool, build_statements: Callable[..., list[str]]
    ) -> None:
        """Stage any rows for each target table, then run the SQL from ``build_statements`` in one transaction."""
        if not self._is_fit and (errors := self.faults()):
            raise UnfitTableError(
                f"the table {self.name} is unfit: {'; '.join(errors)}"
            )
        self._is_fit = True
        typed_df = df.select(
            *(F.col(column.name).cast(column.type) for column in self._fields(has_ids))
        )
        is_in_range = self.layout.has_storable_times()
        with kept(typed_df), ExitStack() as stack:
            counts = typed_df.agg(
                F.count_if(is_in_range), F.count_if(~is_in_range)
            ).first()
            writes = [(self, typed_df.filter(is_in_range))] if counts[0] else []
            if counts[1]:
                overflow_df = typed_df.filter(~is_in_range).withColumns(
                    self.layout.times_to_integers()
                )
                writes.append((self._far.create_if_missing(HIGH_ID_BASE), overflow_df))
            statements = []
            for table, table_df in writes:
                staging = stack.enter_context(
                    table._staged(table_df, table._fields(has_ids))
                )
                statements += build_statements(
                    table._quoted, staging, table.layout, table._fields(has_ids)
                )
            # Streams also run empty micro-batches just to finalize windows. Skip the transaction for those.
            if statements:
                self.database.execute(*statements)

    @contextmanager
    def _staged(self, df: DataFrame, fields: Sequence[Field]) -> Iterator[str]:
        # Depending on its settings, a database may silently truncate strings that are too long.
        length_check = F.assert_true(
            self.layout.fits(), f"a text is too long for the table {self.name}"
        ).isNull()
        repartitioned_df = df.repartition(
            self.writers, *(key.name for key in self.layout.keys)
        )
        first_column = fields[0].name
        validated_df = repartitioned_df.withColumn(
            first_column, F.when(length_check, F.col(first_column))
        )

        staging = self.database.dialect.quote(f"clicktide_staging_{uuid.uuid4().hex}")
        self.database.execute(
            self.database.dialect.create_staging(staging, self.layout, fields)
        )
        try:
            properties = {**self.database.options, "batchsize": str(JDBC_BATCH_SIZE)}
            validated_df.write.jdbc(
                self.database.url, staging, mode="append", properties=properties
            )
            yield staging
        finally:
            self.database.execute(f"DROP TABLE {staging}")


@contextmanager
def scratch_table(
    spark: SparkSession, layout: TableLayout
) -> Iterator[RelationalTable]:
    """Yield an empty table in the configured database, or an embedded one if none is set, and drop it on exit."""
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if not url and not is_local_mode(spark):
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database that every executor can reach"
        )
    with (
        nullcontext(Database.from_environment(spark, url))
        if url
        else embedded_database(spark)
    ) as database:
        table = RelationalTable(
            database, f"clicktide_scratch_{uuid.uuid4().hex}", layout
        ).create_if_missing()
        try:
            yield table
        finally:
            existing_tables = filter(database.has_table, (table.name, table._far.name))
            database.execute(
                *(
                    f"DROP TABLE {database.dialect.quote(name)}"
                    for name in existing_tables
                )
            )
