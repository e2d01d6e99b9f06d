"""The patient store: a typed Parquet table in the Spark catalog, with one partition per delivery.

A delivery becomes visible only after all its files are written and validated and its commit marker is created.
A failed job therefore exposes no partial data, and a rerun overwrites the uncommitted files. Overwriting the
table writes a new *generation* alongside the old one, which stays current until the new marker exists and is
never deleted by this module. Markers are stored with the data, so a store can be reopened from any catalog.
Concurrent writers are not supported.
"""

import logging
import re
from collections import defaultdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlens import storage
from cohortlens.schema import PATIENTS, REQUIRED_COLUMNS, STORED_RECORD

log = logging.getLogger(__name__)

FIRST_DELIVERY = "initial"
SAVE_MODES = ("errorifexists", "append", "overwrite")

# The marker file name ends with the delivery's max key, so an append can find it without a table scan.
_LOADED_MARKER_PREFIX = "_LOADED_"
_PARTITION_PATTERN = r"generation=(\d+)/delivery=([^/]+)"


def _validate_name(name: str, pattern: str) -> str:
    if not re.fullmatch(pattern, name, re.ASCII):
        raise ValueError(f"{name!r} must match {pattern}")
    return name


class PatientStore:
    """Manage ``database.table``, stored at ``root/table``. The table and directory are created if missing."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "cardiac",
        table: str = "patients",
    ):
        root = storage.qualify_path(spark, root)
        database = _validate_name(database, r"\w+")
        table = _validate_name(table, r"\w+")
        self.spark = spark
        self.name = f"`{database}`.`{table}`"
        self.location = f"{root}/{table}"

        storage.make_dir(spark, self.location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :root", {"root": root}
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({PATIENTS.toDDL()}, generation INT, delivery STRING) "
            "USING parquet PARTITIONED BY (generation, delivery) LOCATION :location",
            {"location": self.location},
        )
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESC EXTENDED {self.name}").collect()
        }
        if storage.qualify_path(spark, metadata["Location"]) != self.location:
            raise ValueError(
                f"{self.name} is stored at {metadata['Location']}, not at {self.location}"
            )
        self._publish()

    def _current(self) -> tuple[int, dict[str, int | None]]:
        """Return the latest generation with a committed delivery, along with its deliveries."""
        generations = defaultdict(dict)
        for path in storage.glob(
            self.spark,
            f"{self.location}/generation=*/delivery=*/{_LOADED_MARKER_PREFIX}*",
        ):
            generation, delivery, max_key = re.search(
                rf"{_PARTITION_PATTERN}/{_LOADED_MARKER_PREFIX}([-\d]*)$", path
            ).groups()
            generations[int(generation)][delivery] = int(max_key) if max_key else None
        latest_generation = max(generations, default=1)
        return latest_generation, generations[latest_generation]

    def deliveries(self) -> dict[str, int | None]:
        """Map each committed delivery to its max key, or to ``None`` if it is empty."""
        return self._current()[1]

    def read(self, with_context: bool = False) -> DataFrame:
        """Read the published records. ``with_context`` adds the nullable subject, date, BMI, smoker and area columns."""
        current_df = self.spark.table(self.name).filter(
            F.col("generation") == self._published
        )
        return current_df.select(*(PATIENTS if with_context else STORED_RECORD).names)

    def next_patient_id(self) -> int:
        return (
            max(
                (key for key in self.deliveries().values() if key is not None),
                default=0,
            )
            + 1
        )

    def check_writable(self, mode: str, delivery: str = FIRST_DELIVERY) -> None:
        """Fail fast, before any records are processed, if :meth:`save` would reject this mode or delivery name."""
        _validate_name(delivery, r"[\w.-]+")
        if mode not in SAVE_MODES:
            raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
        if mode == "errorifexists" and self.deliveries():
            raise FileExistsError(
                f"{self.name} is already loaded; ask to append or to overwrite"
            )
        if mode == "append" and delivery in self.deliveries():
            raise FileExistsError(f"{self.name} already holds delivery {delivery!r}")

    def save(
        self,
        patients: DataFrame,
        mode: str = "errorifexists",
        delivery: str = FIRST_DELIVERY,
        skip_key_check: bool = False,
    ) -> None:
        """Write typed, keyed records as a delivery: an initial load, an append or a full overwrite.

        The whole delivery is rejected if a required column contains a null, or if a key is duplicated or
        already stored. Set ``skip_key_check`` to skip the uniqueness check for newly generated keys.
        """
        self.check_writable(mode, delivery)
        generation, committed_deliveries = self._current()
        is_new_generation = mode == "overwrite" and bool(committed_deliveries)
        observation = Observation()
        partition_path = f"{self.location}/generation={generation + is_new_generation}/delivery={delivery}"
        null_counts = (
            F.count_if(F.isnull(name)).alias(name) for name in REQUIRED_COLUMNS
        )
        key_bounds = F.min("patient_id").alias("smallest"), F.max("patient_id").alias(
            "largest"
        )
        patients.to(PATIENTS).observe(
            observation, *key_bounds, *null_counts
        ).write.mode("overwrite").parquet(partition_path)

        metrics = observation.get
        if cols_with_nulls := [name for name in REQUIRED_COLUMNS if metrics[name]]:
            raise ValueError(
                f"delivery {delivery!r} has records without {', '.join(cols_with_nulls)}"
            )
        if not skip_key_check and metrics["largest"] is not None:
            keys = self.spark.read.schema("patient_id bigint").parquet(partition_path)
            if mode == "append":
                keys = keys.union(
                    self.read()
                    .select("patient_id")
                    .filter(F.col("patient_id") >= metrics["smallest"])
                )
            if (
                duplicate := keys.groupBy("patient_id")
                .count()
                .filter("count > 1")
                .first()
            ):
                raise ValueError(
                    f"delivery {delivery!r} would store key {duplicate.patient_id} twice"
                )
        storage.touch(
            self.spark,
            f"{partition_path}/{_LOADED_MARKER_PREFIX}{'' if metrics['largest'] is None else metrics['largest']}",
        )
        self._publish()
        if is_new_generation:
            log.info(
                "%s/generation=%d is replaced, and can go once nothing reads it",
                self.location,
                generation,
            )

    def _publish(self) -> None:
        """Sync the catalog partitions with the current generation's committed deliveries."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        registered = {
            re.fullmatch(_PARTITION_PATTERN, row.partition).groups()
            for row in partition_rows
        }
        self._published, deliveries = self._current()
        committed = {(str(self._published), name) for name in deliveries}
        for operation, partitions in (
            ("DROP", registered - committed),
            ("ADD", committed - registered),
        ):
            for generation, name in partitions:
                statement = f"ALTER TABLE {self.name} {operation} PARTITION (generation = {generation}, delivery = :name)"
                self.spark.sql(statement, {"name": name})
        self.spark.catalog.refreshTable(self.name)


def save_patients(
    patients: DataFrame,
    store: PatientStore,
    mode: str = "errorifexists",
    delivery: str = FIRST_DELIVERY,
) -> DataFrame:
    """Save records that are already typed and keyed, and return the updated table with all its columns."""
    store.save(patients, mode, delivery)
    return store.read(with_context=True)
