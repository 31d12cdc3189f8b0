"""Product history job: track product changes over time (SCD Type 2), which the insert-only catalogue does not do."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.catalog.labels import Vocabulary
from gleanery.operators.catalog.versions import (
    TRACKED_SCHEMA,
    observations,
    build_product_versions,
)
from gleanery.operators.keyed import last_per_key
from gleanery.sources.history import AppendOnlyTable, BatchKeys
from gleanery.sources.scratch import materialize

log = logging.getLogger(__name__)

OBSERVATION_SCHEMA = f"code string, seq bigint, fetched_at timestamp, {TRACKED_SCHEMA}"
REVISION_SCHEMA = (
    f"code string, version_no int, valid_from timestamp, valid_to timestamp, observations bigint, {TRACKED_SCHEMA},"
    " revision int"
)


class ProductHistory:
    """Storage for all product observations and the versions derived from them.

    A late-arriving row can change versions long after they were written, but never removes one. Existing data is not
    rewritten: a changed version is appended again with a higher ``revision``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._observed = AppendOnlyTable(
            spark,
            f"{root}/observations",
            OBSERVATION_SCHEMA,
            ["code", "seq"],
            bucketed=True,
            searched=["code"],
        )
        self._revisions = AppendOnlyTable(
            spark,
            f"{root}/versions",
            REVISION_SCHEMA,
            ["code", "version_no", "revision"],
        )

    def versions(self) -> DataFrame:
        """Return the latest revision of each version, or an empty DataFrame if nothing has been merged."""
        return _get_latest_revisions(self._revisions.read())

    def merge(
        self, fetch_log: DataFrame, vocabulary: Vocabulary = Vocabulary()
    ) -> DataFrame:
        """Merge one batch of responses, and return the new or changed versions.

        Only codes with a new observation are recomputed. The merge is idempotent, and rerunning it completes an
        interrupted merge.
        """
        self._observed.add(observations(fetch_log, vocabulary))
        last_merged_batch = self._revisions.note().get("merged_lot", 0)
        latest_batch = self._observed.last_lot()
        affected_codes = BatchKeys(
            self._observed.read(last_merged_batch + 1, latest_batch), "code"
        )
        versions = build_product_versions(
            materialize(affected_codes.rows_of(self._observed.read(), "seq"))
        )
        changed_versions = versions.subtract(
            _get_latest_revisions(
                affected_codes.rows_of(self._revisions.read(), "version_no")
            )
        )
        log.info(
            "merging the new observations of %d code(s)", affected_codes.values.count
        )
        return self._revisions.append(
            changed_versions.withColumn("revision", F.lit(latest_batch)),
            merged_lot=latest_batch,
        ).drop("revision")


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    return last_per_key(revisions, ["code", "version_no"], "revision").drop("revision")
