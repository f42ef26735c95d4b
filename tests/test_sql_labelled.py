"""Labelled-corpus jobs agree with their expected-result SQL."""

import pytest

from chirpflow.plans import labelled as L
from tests.sqlcheck import assert_same

CASES = [
    (L.class_balance, L.CLASS_BALANCE_SQL),
    (L.label_index, L.LABEL_INDEX_SQL),
    (L.clean_text_column, L.CLEAN_TEXT_COLUMN_SQL),
    (L.label_noise_report, L.LABEL_NOISE_REPORT_SQL),
    (L.feature_vocabulary, L.FEATURE_VOCABULARY_SQL),
    (L.shipped_model_quality, L.SHIPPED_MODEL_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)
