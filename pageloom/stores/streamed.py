"""State stores for response streams. A partially applied batch can be retried safely."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from pageloom.model import Template
from pageloom.operators import listings
from pageloom.operators.gold_records import name_problems
from pageloom.operators.joins import skew_join
from pageloom.sources.versioned import VersionedTable
from pageloom.stores.catalog import Discovered
from pageloom.stores.layers import Layers
from pageloom.template import TEMPLATE

logger = logging.getLogger(__name__)


class ResponseHeaderStore:
    """The headers of all responses seen so far, used to validate listings across batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, spread_by="source_id")

    def add(self, responses: DataFrame) -> DataFrame:
        """Append the response headers and return all for their sources, including duplicates."""
        headers = listings.extract_response_headers(responses).distinct()
        appended_df = self._table.append(self._table.gather(headers))
        source_ids = appended_df.select("source_id").distinct()
        return skew_join(
            self._table.read_beside(appended_df), source_ids, "source_id", "left_semi"
        )


class StreamingSync(Layers):
    """Sync the stores under ``path`` from responses arriving in any order, without checkpoints.

    A stream delivers each response only once, so bronze ingests responses for every table, and
    silver is updated when the catalog later adds, renames or drops a table. With ``keep_added``,
    the warehouse gets a column for each added name and type, and ``name_problems`` lists the column
    names that need review.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        template: Template = TEMPLATE,
        keep_added: bool = False,
        load: bool = False,
    ) -> None:
        super().__init__(spark, path, template, keep_added, load, keep_types=True)
        self.name_problems = VersionedTable(spark, f"{path}/name_problems")
        self._template = template
        self._reports_names = keep_added and load

    def add(
        self,
        responses: DataFrame,
        discovered: Discovered | None,
        owners: DataFrame,
        owners_stamp: int | None = None,
    ) -> None:
        """Apply ``responses``, any pending ones they unblock, and ``discovered`` catalog changes."""
        with self.running() as run:
            run.phase = "extract"
            catalog_update = self.catalog.compare(discovered)
            if not self.bronze.table.exists() or not responses.isEmpty():
                self.bronze.add(responses)
            processed_version = self.silver.table.latest().marks.get("bronze", 0)
            self._update_silver(
                catalog_update,
                processed_version,
                bronze=self.bronze.table.latest().number,
            )
            self._update_gold(run, owners, owners_stamp)
            run.phase = "save"
            if self._reports_names:
                self._report_names()
            self.catalog.save(catalog_update)

    def _report_names(self) -> None:
        """Record column names newly flagged as ``left_out``, ``clash`` or ``several_types``."""
        reported_version = self.name_problems.latest().marks.get("silver", 0)
        silver_version = self.silver.table.latest().changed_in
        if reported_version == silver_version:
            return
        pages = self.silver.written_since(reported_version)
        gold_columns = self.gold.table.schema().names
        mixed_type_names = lit(self.warehouse.names_of_several_types()).cast(
            "array<string>"
        )
        problems_df = name_problems(pages, gold_columns, self._template).select(
            "column_name", "problem"
        )
        mixed_type_df = pages.sparkSession.range(1).select(
            explode(mixed_type_names), lit("several_types")
        )
        problems_df = problems_df.union(mixed_type_df)
        new_problems_df = (
            problems_df.subtract(self.name_problems.read())
            if reported_version
            else problems_df.distinct()
        )
        if count := self.name_problems.append(
            new_problems_df, silver=silver_version
        ).count():
            logger.warning(
                "%d added names need a look; see %s", count, self.name_problems.path
            )
