"""Text parsing and regression-input queries against their reference SQL."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck
from gwaspark.plans import heritability as H

CASES = [
    ("read_sumstats_files", H.read_sumstats_files_query, H.READ_SUMSTATS_FILES_SQL),
    ("sumstats_file_rejects", H.sumstats_file_rejects_query, H.SUMSTATS_FILE_REJECTS_SQL),
    ("annot_m_totals", H.annot_m_totals_query, H.ANNOT_M_TOTALS_SQL),
    ("chisq_cap", H.chisq_cap_query, H.CHISQ_CAP_SQL),
    ("filter_chisq", H.filter_chisq_query, H.FILTER_CHISQ_SQL),
    ("chisq_outlier_snps", H.chisq_outlier_snps_query, H.CHISQ_OUTLIER_SNPS_SQL),
    ("qc_few_snps", H.qc_few_snps_query, H.QC_FEW_SNPS_SQL),
    ("regression_input_qc", H.regression_input_qc_query, H.REGRESSION_INPUT_QC_SQL),
    ("regression_stage_counts", H.regression_stage_counts_query, H.REGRESSION_STAGE_COUNTS_SQL),
    ("jackknife_blocks", H.jackknife_blocks_query, H.JACKKNIFE_BLOCKS_SQL),
    ("annot_overlap", H.annot_overlap_query, H.ANNOT_OVERLAP_SQL),
    ("constant_annots", H.constant_annots_query, H.CONSTANT_ANNOTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), duck(root), sql) >= 0
