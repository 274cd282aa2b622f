"""Every job that has an equivalent SQL statement gives the same rows as that SQL run on DuckDB."""

from __future__ import annotations

import os

import pytest

from grantlake.plans import analytics, beneficiaries, measures, models, quality, query, rollup
from tests.oracle import assert_same_rows

CASES = {
    "grant_rollup": (rollup.grant_rollup, rollup.GRANT_ROLLUP_SQL),
    "join_grants_components": (rollup.join_grants_components, rollup.JOIN_GRANTS_COMPONENTS_SQL),
    "join_components_instruments": (rollup.join_components_instruments, rollup.JOIN_COMPONENTS_INSTRUMENTS_SQL),
    "yearly_aid_element_total": (rollup.yearly_aid_element_total, rollup.YEARLY_AID_ELEMENT_TOTAL_SQL),
    "rollup_total_reconciliation": (rollup.rollup_total_reconciliation, rollup.ROLLUP_TOTAL_RECONCILIATION_SQL),
    "orphan_components": (quality.orphan_components, quality.ORPHAN_COMPONENTS_SQL),
    "orphan_instruments": (quality.orphan_instruments, quality.ORPHAN_INSTRUMENTS_SQL),
    "grants_without_components": (quality.grants_without_components, quality.GRANTS_WITHOUT_COMPONENTS_SQL),
    "aid_element_exceeds_nominal": (quality.aid_element_exceeds_nominal, quality.AID_ELEMENT_EXCEEDS_NOMINAL_SQL),
    "zero_amount_instruments": (quality.zero_amount_instruments, quality.ZERO_AMOUNT_INSTRUMENTS_SQL),
    "unknown_year_grants": (quality.unknown_year_grants, quality.UNKNOWN_YEAR_GRANTS_SQL),
    "fiscal_code_shape_check": (quality.fiscal_code_shape_check, quality.FISCAL_CODE_SHAPE_CHECK_SQL),
    "near_duplicate_grants": (quality.near_duplicate_grants, quality.NEAR_DUPLICATE_GRANTS_SQL),
    "duplicate_concession_codes": (quality.duplicate_concession_codes, quality.DUPLICATE_CONCESSION_CODES_SQL),
    "distinct_grants": (quality.distinct_grants, quality.DISTINCT_GRANTS_SQL),
    "grants_per_source_file": (quality.grants_per_source_file, quality.GRANTS_PER_SOURCE_FILE_SQL),
    "title_word_frequency": (quality.title_word_frequency, quality.TITLE_WORD_FREQUENCY_SQL),
    "project_text_search": (quality.project_text_search, quality.PROJECT_TEXT_SEARCH_SQL),
    "instrument_code_descriptions": (quality.instrument_code_descriptions, quality.INSTRUMENT_CODE_DESCRIPTIONS_SQL),
    "concessions_across_years": (quality.concessions_across_years, quality.CONCESSIONS_ACROSS_YEARS_SQL),
    "beneficiary_register": (beneficiaries.beneficiary_register, beneficiaries.BENEFICIARY_REGISTER_SQL),
    "measure_budget_utilisation": (measures.measure_budget_utilisation, measures.MEASURE_BUDGET_UTILISATION_SQL),
    "measure_overlap": (measures.measure_overlap, measures.MEASURE_OVERLAP_SQL),
    "grants_outside_measure_validity": (
        measures.grants_outside_measure_validity, measures.GRANTS_OUTSIDE_MEASURE_VALIDITY_SQL
    ),
    "de_minimis_ceiling_by_regulation": (
        measures.de_minimis_ceiling_by_regulation, measures.DE_MINIMIS_CEILING_BY_REGULATION_SQL
    ),
    "table_condition_filter": (query.table_condition_filter, query.TABLE_CONDITION_FILTER_SQL),
    "table_sql_query": (query.table_sql_query, query.TABLE_SQL_QUERY_SQL),
    "partition_years": (query.partition_years, query.PARTITION_YEARS_SQL),
    "beneficiary_entity_resolution": (models.beneficiary_entity_resolution, models.BENEFICIARY_ENTITY_RESOLUTION_SQL),
}
for _name in [
    "aid_by_region_year", "aid_by_measure", "top_beneficiaries_by_aid", "beneficiary_cumulative_aid",
    "three_year_aid_ceiling_check", "instrument_type_mix", "sector_distribution", "regulation_objective_cube",
    "region_year_subtotals", "monthly_concession_trend", "beneficiary_type_share", "median_grant_size_by_region",
    "grant_amount_histogram", "beneficiary_rank_in_region", "latest_grant_per_beneficiary", "measure_year_growth",
    "large_grant_outliers", "cup_project_totals", "measure_beneficiary_concentration",
]:
    CASES[_name] = (getattr(analytics, _name), getattr(analytics, f"{_name.upper()}_SQL"))


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_small(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_table_preview(spark, sf_small):
    from grantlake.sources.tables import read_table

    stored = read_table(spark, sf_small, "strumenti")
    preview = query.table_preview(spark, sf_small, "strumenti", 7)
    assert preview.count() == 7
    assert preview.exceptAll(stored).count() == 0
    assert query.table_preview(spark, sf_small, "aiuti", 10**9).count() == stored.sparkSession.read.parquet(
        os.path.join(sf_small, "aiuti.parquet")
    ).count()
