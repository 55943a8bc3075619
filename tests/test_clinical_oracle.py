"""Clinical jobs against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from quayside.plans import clinical as c
from tests.compare import assert_same_rows

CASES = [
    (c.mortality_by_admission_type_job, c.MORTALITY_BY_ADMISSION_TYPE_SQL),
    (c.icu_mortality_by_age_band_job, c.ICU_MORTALITY_BY_AGE_BAND_SQL),
    (c.mortality_by_diagnosis_job, c.MORTALITY_BY_DIAGNOSIS_SQL),
    (c.stay_by_diagnosis_job, c.STAY_BY_DIAGNOSIS_SQL),
    (c.icu_vs_ward_job, c.ICU_VS_WARD_SQL),
    (c.icu_stay_bands_job, c.ICU_STAY_BANDS_SQL),
    (c.icu_summary_job, c.ICU_SUMMARY_SQL),
    (c.diagnosis_pairs_job, c.DIAGNOSIS_PAIRS_SQL),
    (c.top_diagnoses_by_gender_job, c.TOP_DIAGNOSES_BY_GENDER_SQL),
    (c.icu_readmissions_48h_job, c.ICU_READMISSIONS_48H_SQL),
    (c.icu_cohort_top_diagnoses_job, c.ICU_COHORT_TOP_DIAGNOSES_SQL),
    (c.highest_rate_group_job, c.HIGHEST_RATE_GROUP_SQL),
    (c.clinical_overview_job, c.CLINICAL_OVERVIEW_SQL),
    (c.clinical_null_profile_job, c.CLINICAL_NULL_PROFILE_SQL),
    (c.stay_length_describe_job, c.STAY_LENGTH_DESCRIBE_SQL),
    (c.category_value_counts_job, c.CATEGORY_VALUE_COUNTS_SQL),
    (c.admission_type_gender_share_job, c.ADMISSION_TYPE_GENDER_SHARE_SQL),
    (c.stay_length_histogram_job, c.STAY_LENGTH_HISTOGRAM_SQL),
    (c.age_box_stats_job, c.AGE_BOX_STATS_SQL),
    (c.admissions_per_patient_job, c.ADMISSIONS_PER_PATIENT_SQL),
    (c.codes_per_patient_job, c.CODES_PER_PATIENT_SQL),
    (c.diagnoses_per_admission_by_type_job, c.DIAGNOSES_PER_ADMISSION_BY_TYPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), tables, sql)
