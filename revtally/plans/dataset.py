"""Access to a data folder's input tables and the staging relations derived from them."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from revtally import schemas
from revtally.operators import cohorts, staging
from revtally.operators.ledger_store import get_ledger_table
from revtally.operators.merging import BillingStore, SnapshotStore
from revtally.schemas import TableSpec
from revtally.settings import DEFAULTS, Settings
from revtally.sources.csv_files import read_lines
from revtally.sources.files import Folder
from revtally.sources.inputs import read_table
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import CheckpointFn
from revtally.vocabulary import BILLING_SOURCE, SNAPSHOT_SOURCE


class Dataset:
    """Lazily loaded DataFrames for one data folder.

    A table's files are listed on first access, so all reports built from one ``Dataset`` see the
    same input even while new files arrive. A billing log, snapshot or ledger that a job has stored
    in the folder takes precedence over the raw input. A stored ledger is read as is, unless
    ``restage`` is set, in which case the ledger is rebuilt from the sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        restage: bool = False,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._restage = restage
        self.settings = settings

    @cached_property
    def billing(self) -> DataFrame:
        store = BillingStore(self._spark, self._data_dir)
        if store.table.exists():
            return store.events()
        return self._table(schemas.BILLING_EVENTS)

    @cached_property
    def snapshot(self) -> DataFrame:
        store = SnapshotStore(self._spark, self._data_dir)
        if store.table.exists():
            return store.customers()
        return self._table(schemas.CUSTOMER_SNAPSHOT)

    @cached_property
    def feed(self) -> DataFrame:
        return self._table(schemas.BILLING_FEED)

    @cached_property
    def updates(self) -> DataFrame:
        return self._table(schemas.SNAPSHOT_UPDATES)

    @cached_property
    def manual_entries(self) -> DataFrame:
        return self._table(schemas.MANUAL_LEDGER)

    @cached_property
    def prices(self) -> DataFrame:
        return self._table(schemas.PLAN_PRICES)

    @cached_property
    def trial(self) -> DataFrame:
        return self._table(schemas.CONTRACT_TRIAL)

    def plain_parquet(self, spec: TableSpec) -> str | None:
        """Return the Parquet input path, or None if it is missing or a stored table replaces it."""
        file_name = f"{spec.name}.parquet"
        if StoredTable(self._spark, f"{self._data_dir}/{spec.name}").exists():
            return None
        folder = Folder(self._spark, self._data_dir)
        return folder.uri(file_name) if folder.holds(file_name) else None

    def export_lines(
        self, lines_spec: TableSpec, checkpoint: CheckpointFn
    ) -> DataFrame:
        """Read an export's raw lines from its CSV folder, falling back to its lines table."""
        csv_folder = lines_spec.name.removesuffix("_lines")
        if Folder(self._spark, self._data_dir).holds(csv_folder):
            return read_lines(self._spark, f"{self._data_dir}/{csv_folder}", checkpoint)
        return self._table(lines_spec)

    @cached_property
    def staged_ledger(self) -> DataFrame:
        """The ledger built from the current billing log and customer snapshot."""
        return staging.build_ledger(self.billing, self.snapshot, self.settings)

    @cached_property
    def stored_ledger(self) -> DataFrame | None:
        """The folder's stored ledger, or None if there is none or ``restage`` is set.

        ``mrr_type`` is lowercased so that manual entries match case-insensitively.
        """
        table = get_ledger_table(self._spark, self._data_dir)
        if self._restage or not table.exists():
            return None
        return table.read().withColumn("mrr_type", lower("mrr_type"))

    @cached_property
    def ledger(self) -> DataFrame:
        return self.staged_ledger if self.stored_ledger is None else self.stored_ledger

    @cached_property
    def billing_movements(self) -> DataFrame:
        if self.stored_ledger is None:
            return staging.classify_billing_events(self.billing)
        return self.stored_ledger.filter(col("data_source") == BILLING_SOURCE)

    @cached_property
    def snapshot_movements(self) -> DataFrame:
        if self.stored_ledger is None:
            return staging.snapshot_events(self.snapshot, self.settings)
        return self.stored_ledger.filter(col("data_source") == SNAPSHOT_SOURCE)

    @cached_property
    def ledger_with_manual_entries(self) -> DataFrame:
        return self.staged_ledger.unionByName(self.manual_entries)

    def cohort_retention(self, since: date | None = None) -> DataFrame:
        """Build the cohort retention matrix, using the signups in ``ledger``."""
        return cohorts.cohort_retention(
            self.billing,
            self.snapshot,
            since,
            self.settings.anchor,
            ledger=self.stored_ledger,
        )

    def _table(self, spec: TableSpec) -> DataFrame:
        return read_table(self._spark, self._data_dir, spec)
