"""Retrying tasks that fail partway through, as on executor loss, does not affect the results."""

from adtally.operators import attribution
from adtally.plans import loads
from adtally.queries.attribution import CHANNEL_ATTRIBUTION_SQL
from adtally.queries.loading import CSV_STAGING_LOAD_SQL, STAGING_QUARANTINE_SQL
from adtally.sources.landing import land_files
from adtally.sources.store import TableStore
from adtally.sources.tables import read_table
from tests.support import assert_same_rows, make_flaky_dataframe, run_sql


def read_flaky_table(spark, data_dir, name):
    return make_flaky_dataframe(read_table(spark, data_dir, name))


def test_file_landing_is_retry_safe(spark, awkward_data, tmp_path):
    landing_dir = land_files(
        read_flaky_table(spark, awkward_data, "csv_files"),
        "body",
        str(tmp_path / "landing"),
        "csv",
    )
    staging_df = loads.load_staging(
        landing_dir, TableStore(spark, str(tmp_path / "store"))
    )
    assert_same_rows(staging_df, run_sql(CSV_STAGING_LOAD_SQL, awkward_data))


def test_quarantine_with_sequential_ids_is_retry_safe(
    spark, awkward_data, tmp_path, either_join
):
    staging_df = read_flaky_table(spark, awkward_data, "campaign_staging")
    rejected_df = loads.quarantine_rejected(
        staging_df, TableStore(spark, str(tmp_path))
    )
    assert_same_rows(
        rejected_df.groupBy("campaign_id", "reason").count(),
        run_sql(STAGING_QUARANTINE_SQL, awkward_data),
    )


def test_attribution_with_sampled_window_slices_is_retry_safe(spark, awkward_data):
    input_dfs = [
        read_flaky_table(spark, awkward_data, name)
        for name in ("touchpoints", "conversions")
    ]
    assert_same_rows(
        attribution.channel_attribution(*input_dfs),
        run_sql(CHANNEL_ATTRIBUTION_SQL, awkward_data),
    )
