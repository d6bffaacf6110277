"""Each job with a reference SQL must equal it on the sample tables."""

import pytest

from crmframe.plans import catalog as C
from crmframe.plans import extraction as E
from tests.compare import assert_same, data_root

CASES = {
    "scan_object": (E.scan_object, E.SCAN_OBJECT_SQL),
    "extract_object": (E.extract_object, E.EXTRACT_WON_SINCE_2025_SQL),
    "adhoc_query": (E.adhoc_query, E.RENEWALS_FLAT_SQL),
    "select_fields": (E.select_fields_job, E.LEAD_CONTACT_FIELDS_SQL),
    "filter_where": (E.filter_where_job, E.LARGE_BANKING_ACCOUNTS_SQL),
    "filter_like": (E.filter_like_job, E.CAFE_ACCOUNTS_SQL),
    "filter_in": (E.filter_in_job, E.WON_OR_NEGOTIATING_SQL),
    "filter_parent_path": (E.filter_parent_path, E.BANKING_PARENT_DEALS_SQL),
    "record_metadata": (E.record_metadata, E.DEALS_WITH_METADATA_SQL),
    "empty_placeholder": (E.empty_placeholder, E.NEGATIVE_REVENUE_OR_NULL_ROW_SQL),
    "flatten_records": (E.flatten_records, E.FLAT_ACCOUNTS_SQL),
    "prune_nested_metadata": (E.prune_nested_metadata, E.ACCOUNT_OWNER_NAMES_SQL),
    "total_size": (E.total_size_job, E.OPEN_DEAL_ROWS_SQL),
    "order_by": (E.order_by_job, E.TOP_50_DEALS_SQL),
    "limit_rows": (E.limit_rows_job, E.FIRST_200_ACCOUNTS_SQL),
    "union_batches": (E.union_batches_job, E.LEAD_BATCHES_UNION_SQL),
    "distinct_rows": (E.distinct_rows_job, E.DEAL_STATE_COMBINATIONS_SQL),
    "first_non_null": (E.first_non_null_job, E.FIRST_LEAD_VALUES_SQL),
    "apply_labels": (E.apply_labels, E.LABELLED_ACCOUNTS_SQL),
    "disambiguate_labels": (C.disambiguate_labels, C.NUMBERED_LABELS_SQL),
    "label_map": (C.label_map, C.API_NAME_TO_LABEL_SQL),
    "label_collisions": (C.label_collisions, C.CLASHING_LABELS_SQL),
    "object_catalog": (C.object_catalog, C.OBJECT_NAMES_SQL),
    "field_list": (C.field_list, C.FIELD_NAMES_TEXT_SQL),
    "field_catalog": (C.field_catalog, C.OPPORTUNITY_FIELDS_SQL),
    "group_collect": (C.group_collect, C.LABEL_POSITIONS_SQL),
    "explode_aligned": (C.explode_aligned_job, C.FIELD_POSITIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)
