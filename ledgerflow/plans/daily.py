"""Daily warehouse load: stage the day's balances, merge them into the target and validate the result."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerflow.analytics.balances import build_staging_rows
from ledgerflow.layouts import BY_CUSTOMER, TARGET_NAME, TARGET_SCHEMA
from ledgerflow.plans.gold import read_curated
from ledgerflow.plans.merging import merge_into
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.staging import StagingArea


def run_daily(
    curated: Namespace,
    warehouse: Namespace,
    run_at: datetime,
    target_name: str = TARGET_NAME,
    keys: Sequence[str] = BY_CUSTOMER,
) -> DataFrame:
    """Load the curated layout A accounts and customers into the target and return the stored table.

    The merge is committed only after it passes validation. Rerunning a day overwrites its staging table and
    leaves the target unchanged.
    """
    target = warehouse.table(target_name)
    target.create_if_absent(TARGET_SCHEMA)
    staging_name = StagingArea(warehouse, target_name).stage(
        build_staging_rows(*read_curated(curated), keys), run_at
    )
    return merge_into(target, warehouse.table(staging_name).read(), keys, validate=True)
