"""Hospital records: outcome rates, stay lengths, ICU cohorts, co-occurring diagnoses and
table profiles. Every job is joins and aggregates over the patient hierarchy
(patient -> admission -> diagnosis or ICU stay)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.columns import duration_days
from quayside.operators import profile
from quayside.sources.tables import read_table

# Age bands: right-closed edges and their labels; ages of 0 or above 100 fall outside.
AGE_EDGES = [0, 18, 35, 50, 65, 80, 100]
AGE_LABELS = ["0-18", "19-35", "36-50", "51-65", "66-80", "80+"]

# ICU stay-length bands in days: up to 1, over 1 up to 7, over 7.
STAY_BANDS = [("short", None, 1.0), ("medium", 1.0, 7.0), ("long", 7.0, None)]

ADMISSION_CATEGORIES = ["admission_type", "admission_location", "discharge_location", "insurance", "race"]

HOSPITAL_TABLES = ["patients", "admissions", "diagnoses_icd", "icustays"]


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def with_los(admissions: DataFrame) -> DataFrame:
    return admissions.withColumn("los_days", duration_days("admittime", "dischtime"))


def icu_rows(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """ICU stays with their admission and patient (inner joins) and ICU and hospital stay."""
    adm = admissions.select(
        "hadm_id", "hospital_expire_flag", "admission_type",
        duration_days("admittime", "dischtime").alias("hospital_los_days"),
    )
    return (
        icustays.select("stay_id", "subject_id", "hadm_id", "intime", "outtime")
        .withColumn("icu_los_days", duration_days("intime", "outtime"))
        .join(adm, "hadm_id")
        .join(patients.select("subject_id", "gender", "anchor_age"), "subject_id")
    )


def with_icu_flag(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """``had_icu``: the admission has at least one ICU stay (no row multiplication)."""
    icu_ids = icustays.select("hadm_id").distinct().withColumn("_icu", F.lit(True))
    return admissions.join(icu_ids, "hadm_id", "left").withColumn("had_icu", F.coalesce("_icu", F.lit(False))).drop("_icu")


# --------------------------------------------------------------------------- outcomes


def mortality_by_admission_type(admissions: DataFrame) -> DataFrame:
    out = admissions.rollup("admission_type").agg(
        F.sum("hospital_expire_flag").cast("long").alias("deaths"),
        F.count(F.lit(1)).alias("cases"),
        F.grouping("admission_type").alias("_g"),
    )
    return out.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("admission_type")).alias("admission_type"),
        "deaths", "cases", (F.col("deaths") * 100.0 / F.col("cases")).alias("death_rate_percent"),
    )


def icu_mortality_by_age_band(icu: DataFrame) -> DataFrame:
    banded = icu.withColumn("age_band", profile.bucketize("anchor_age", AGE_EDGES, AGE_LABELS)).where(
        F.col("age_band").isNotNull()
    )
    out = profile.outcome_rate(banded, "hospital_expire_flag", "age_band")
    return out.select("age_band", "deaths", F.col("cases").alias("stays"), "death_rate_percent")


def diagnosis_admissions(diagnoses: DataFrame, admissions: DataFrame) -> DataFrame:
    return diagnoses.where(F.col("icd_code").isNotNull()).join(with_los(admissions), "hadm_id")


def mortality_by_diagnosis(diagnoses: DataFrame, admissions: DataFrame, min_cases: int = 5) -> DataFrame:
    rows = diagnosis_admissions(diagnoses, admissions)
    out = profile.outcome_rate(rows, "hospital_expire_flag", ["icd_code", "icd_version"])
    return out.where(F.col("cases") >= min_cases).select(
        "icd_code", "icd_version", "cases", "deaths", "death_rate_percent"
    ).orderBy(F.col("death_rate_percent").desc(), F.col("cases").desc(), "icd_code", "icd_version")


def stay_by_diagnosis(diagnoses: DataFrame, admissions: DataFrame, min_cases: int = 5) -> DataFrame:
    rows = diagnosis_admissions(diagnoses, admissions).where(F.col("los_days").isNotNull())
    out = rows.groupBy("icd_code", "icd_version").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg("los_days").alias("mean_los_days"),
        F.median("los_days").alias("median_los_days"),
    )
    return out.where(F.col("cases") >= min_cases).orderBy(F.col("mean_los_days").desc(), "icd_code", "icd_version")


def icu_vs_ward(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    a = with_icu_flag(with_los(admissions), icustays)
    icu, ward = F.col("had_icu"), ~F.col("had_icu")
    flag = F.col("hospital_expire_flag").cast("double")
    out = a.agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(icu).alias("icu_admissions"),
        (F.avg(F.when(icu, flag)) * 100).alias("icu_death_rate_percent"),
        (F.avg(F.when(ward, flag)) * 100).alias("ward_death_rate_percent"),
        F.avg(F.when(icu, F.col("los_days"))).alias("icu_mean_los_days"),
        F.avg(F.when(ward, F.col("los_days"))).alias("ward_mean_los_days"),
    )
    return out.select(
        "admissions", "icu_admissions",
        F.try_divide(F.col("icu_admissions") * 100.0, F.col("admissions").cast("double")).alias("icu_share_percent"),
        "icu_death_rate_percent", "ward_death_rate_percent",
        F.try_divide(F.col("icu_death_rate_percent"), F.nullif(F.col("ward_death_rate_percent"), F.lit(0.0))).alias("rate_ratio"),
        "icu_mean_los_days", "ward_mean_los_days",
    )


def _band_conditions(los: str) -> list[tuple[str, object]]:
    x = F.col(los)
    out = []
    for name, lo, hi in STAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x > lo)
        if hi is not None:
            cond = cond & (x <= hi)
        out.append((name, cond & x.isNotNull()))
    return out


def icu_stay_bands(icustays: DataFrame) -> DataFrame:
    """All three bands, with their share of all stays (open stays count in the total only)."""
    stays = icustays.withColumn("icu_los_days", duration_days("intime", "outtime"))
    aggs = [F.count(F.lit(1)).alias("_all")] + [F.count_if(c).alias(n) for n, c in _band_conditions("icu_los_days")]
    one = stays.agg(*aggs)
    bands = F.array(*[F.struct(F.lit(n).alias("band"), F.col(n).alias("stays")) for n, _, _ in STAY_BANDS])
    long = one.select("_all", F.explode(bands).alias("_b"))
    return long.select(
        F.col("_b.band").alias("band"),
        F.col("_b.stays").cast("long").alias("stays"),
        F.try_divide(F.col("_b.stays") * 100.0, F.col("_all").cast("double")).alias("percent"),
    )


def icu_summary(admissions: DataFrame, icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """Eleven headline ICU metrics as (metric, value) rows.

    Admission-level figures and stay-level figures come from two one-row aggregates, each
    unpivoted and then stacked, so no join between them is needed.
    """
    adm = with_icu_flag(admissions, icustays)
    a = adm.agg(
        F.count(F.lit(1)).cast("double").alias("total_admissions"),
        F.count_if("had_icu").cast("double").alias("icu_admissions"),
        (F.avg(F.when(~F.col("had_icu"), F.col("hospital_expire_flag").cast("double"))) * 100).alias("non_icu_mortality_rate"),
    ).withColumn("icu_admission_rate", F.try_divide(F.col("icu_admissions") * 100.0, F.col("total_admissions")))
    icu = icu_rows(icustays, admissions, patients)
    band_aggs = [F.count_if(c).cast("double").alias(f"{n}_stays") for n, c in _band_conditions("icu_los_days")]
    s = icu.agg(
        F.avg(F.col("anchor_age").cast("double")).alias("mean_icu_age"),
        F.try_divide(F.sum("hospital_expire_flag") * 100.0, F.count(F.lit(1)).cast("double")).alias("icu_mortality_rate"),
        F.avg("icu_los_days").alias("mean_icu_los_days"),
        F.avg("hospital_los_days").alias("mean_hospital_los_days_icu"),
        *band_aggs,
    )
    a_rows = a.unpivot([], ["total_admissions", "icu_admissions", "icu_admission_rate", "non_icu_mortality_rate"], "metric", "value")
    s_rows = s.unpivot([], [c for c in s.columns], "metric", "value")
    return a_rows.unionByName(s_rows).select("metric", F.col("value").cast("double").alias("value"))


# --------------------------------------------------------------------------- diagnoses


def diagnosis_pairs(diagnoses: DataFrame, k: int = 15) -> DataFrame:
    """Most frequent code pairs within admissions, counting repeats (m*n, or m*(m-1)/2).

    Codes are first counted per admission, so each admission contributes one row per
    distinct code to the self-join; AQE's skew join splits an admission with many codes.
    """
    counts = diagnoses.where(F.col("icd_code").isNotNull()).groupBy("hadm_id", "icd_code").agg(
        F.count(F.lit(1)).alias("m")
    )
    a = counts.select("hadm_id", F.col("icd_code").alias("code_a"), F.col("m").alias("m_a"))
    b = counts.select("hadm_id", F.col("icd_code").alias("code_b"), F.col("m").alias("m_b"))
    cross_pairs = a.join(b, "hadm_id").where(F.col("code_a") < F.col("code_b")).select(
        "code_a", "code_b", (F.col("m_a") * F.col("m_b")).alias("w")
    )
    self_pairs = counts.where(F.col("m") > 1).select(
        F.col("icd_code").alias("code_a"), F.col("icd_code").alias("code_b"), (F.col("m") * (F.col("m") - 1) / 2).cast("long").alias("w")
    )
    totals = cross_pairs.unionByName(self_pairs).groupBy("code_a", "code_b").agg(F.sum("w").cast("long").alias("together"))
    return totals.orderBy(F.col("together").desc(), "code_a", "code_b").limit(k)


def top_diagnoses_by_gender(diagnoses: DataFrame, patients: DataFrame, k: int = 10) -> DataFrame:
    rows = diagnoses.where(F.col("icd_code").isNotNull()).join(
        patients.where(F.col("gender").isNotNull()).select("subject_id", "gender"), "subject_id"
    )
    counts = rows.groupBy("gender", "icd_code").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("gender").orderBy(F.col("n").desc(), "icd_code")
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "gender", "rank", "icd_code", "n"
    )


def icu_cohort_top_diagnoses(diagnoses: DataFrame, icustays: DataFrame, k: int = 10) -> DataFrame:
    rows = diagnoses.where(F.col("icd_code").isNotNull()).join(icustays.select("hadm_id"), "hadm_id", "left_semi")
    counts = rows.groupBy("icd_code", "icd_version").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), "icd_code", "icd_version").limit(k)
    w = Window.orderBy(F.col("n").desc(), "icd_code", "icd_version")
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "icd_code", "icd_version", "n")


def codes_per_patient(diagnoses: DataFrame, threshold: int = 20) -> DataFrame:
    out = diagnoses.groupBy("subject_id").agg(F.count_distinct("icd_code").alias("distinct_codes"))
    return out.withColumn("many_codes", F.col("distinct_codes") >= threshold)


def diagnoses_per_admission_by_type(diagnoses: DataFrame, admissions: DataFrame) -> DataFrame:
    per_adm = profile.rows_per_key(diagnoses, "hadm_id", "n_diagnoses")
    joined = per_adm.join(admissions.select("hadm_id", "admission_type"), "hadm_id")
    return joined.groupBy("admission_type").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg("n_diagnoses").alias("mean_diagnoses"),
        F.median("n_diagnoses").alias("median_diagnoses"),
    )


# --------------------------------------------------------------------------- ICU stays


def icu_readmissions(icustays: DataFrame, hours: float = 48.0) -> DataFrame:
    """Share of closed ICU stays followed by the patient's next stay within ``hours``."""
    w = Window.partitionBy("subject_id").orderBy("intime", "stay_id")
    nxt = icustays.withColumn("_next_in", F.lead("intime").over(w))
    gap_h = F.timestamp_diff("MICROSECOND", F.col("outtime"), F.col("_next_in")) / F.lit(3_600_000_000.0)
    flagged = nxt.where(F.col("outtime").isNotNull()).withColumn(
        "_re", F.col("_next_in").isNotNull() & (F.col("_next_in") >= F.col("outtime")) & (gap_h <= hours)
    )
    out = flagged.agg(F.count(F.lit(1)).alias("stays"), F.count_if("_re").alias("readmitted"))
    return out.select(
        "stays", "readmitted", F.try_divide(F.col("readmitted") * 100.0, F.col("stays").cast("double")).alias("rate_percent")
    )


# --------------------------------------------------------------------------- profiles


def highest_rate_group(admissions: DataFrame) -> DataFrame:
    rates = admissions.groupBy("admission_type").agg(
        (F.avg(F.col("hospital_expire_flag").cast("double")) * 100).alias("rate")
    )
    best = rates.orderBy(F.col("rate").desc(), "admission_type").limit(1).select(
        F.lit("highest_death_rate").alias("kind"), F.lit(None).cast("string").alias("column"),
        F.col("admission_type").alias("value"), F.col("rate").alias("figure"),
    )
    long = profile.unpivot_columns(admissions, ADMISSION_CATEGORIES).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), "value")
    modes = counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        F.lit("mode").alias("kind"), "column", "value", F.col("n").cast("double").alias("figure")
    )
    return best.unionByName(modes)


def clinical_overview(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in HOSPITAL_TABLES:
        df = tables[name]
        adm = F.count_distinct("hadm_id") if "hadm_id" in df.columns else F.lit(None)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("subject_id").alias("distinct_subjects"),
                adm.cast("long").alias("distinct_admissions"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_subjects", "distinct_admissions")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clinical_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in HOSPITAL_TABLES:
        part = profile.null_profile(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out.orderBy(F.col("missing_percent").desc(), "table_name", "column_name")


def category_value_counts(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    p = profile.value_counts(patients, ["gender"], ["patients.gender"])
    a = profile.value_counts(admissions, ADMISSION_CATEGORIES, [f"admissions.{c}" for c in ADMISSION_CATEGORIES])
    d = profile.value_counts(diagnoses, [F.substring("icd_code", 1, 1)], ["diagnoses_icd.icd_chapter"])
    return p.unionByName(a).unionByName(d).select("source", "value", "n", "percent")


def admission_type_gender_share(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Gender shares within each admission type, zero cells included."""
    rows = admissions.select("subject_id", "admission_type").join(
        patients.where(F.col("gender").isNotNull()).select("subject_id", "gender"), "subject_id"
    )
    return profile.crosstab_share(rows, "admission_type", "gender")


def age_box_stats(admissions: DataFrame, patients: DataFrame, icustays: DataFrame) -> DataFrame:
    rows = with_icu_flag(admissions.select("hadm_id", "subject_id"), icustays).join(
        patients.select("subject_id", "anchor_age"), "subject_id"
    )
    out = profile.box_stats(rows.withColumn("anchor_age", F.col("anchor_age").cast("double")), "anchor_age", "had_icu")
    return out.select(
        "had_icu", F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def admissions_per_patient(admissions: DataFrame) -> DataFrame:
    per = profile.rows_per_key(admissions, "subject_id", "n_admissions")
    return per.groupBy("n_admissions").agg(F.count(F.lit(1)).alias("patients"))


# --------------------------------------------------------------------------- priority tiers


def icu_priority_tiers(
    icu: DataFrame,
    diagnoses: DataFrame,
    admissions: DataFrame,
    critical_age: int = 80,
    high_age: int = 65,
    long_stay_days: float = 7.0,
    risky_rate: float = 25.0,
    min_cases: int = 3,
) -> DataFrame:
    """Critical, high or standard priority per ICU stay, first matching rule wins.

    critical: age >= critical_age with a stay over long_stay_days, or a diagnosis whose death
    rate (among codes with at least min_cases cases) is at least twice risky_rate;
    high: age >= high_age, a stay over long_stay_days, or a diagnosis at risky_rate or more;
    standard: the rest.
    """
    rates = mortality_by_diagnosis(diagnoses, admissions, min_cases).select("icd_code", "icd_version", "death_rate_percent")
    worst = diagnoses.join(rates, ["icd_code", "icd_version"]).groupBy("hadm_id").agg(
        F.max("death_rate_percent").alias("worst_dx_rate")
    )
    rows = icu.join(worst, "hadm_id", "left")
    age, los, dx = F.col("anchor_age"), F.col("icu_los_days"), F.coalesce("worst_dx_rate", F.lit(0.0))
    tier = (
        F.when(((age >= critical_age) & (los > long_stay_days)) | (dx >= 2 * risky_rate), "critical")
        .when((age >= high_age) | (los > long_stay_days) | (dx >= risky_rate), "high")
        .otherwise("standard")
    )
    return rows.select("stay_id", "subject_id", "hadm_id", "anchor_age", "icu_los_days", "worst_dx_rate", tier.alias("tier"))


# --------------------------------------------------------------------------- jobs over a table folder


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {n: _t(spark, base, n) for n in HOSPITAL_TABLES}


def mortality_by_admission_type_job(spark, base):
    return mortality_by_admission_type(_t(spark, base, "admissions"))


def icu_mortality_by_age_band_job(spark, base):
    t = _tables(spark, base)
    return icu_mortality_by_age_band(icu_rows(t["icustays"], t["admissions"], t["patients"]))


def mortality_by_diagnosis_job(spark, base):
    return mortality_by_diagnosis(_t(spark, base, "diagnoses_icd"), _t(spark, base, "admissions"))


def stay_by_diagnosis_job(spark, base):
    return stay_by_diagnosis(_t(spark, base, "diagnoses_icd"), _t(spark, base, "admissions"))


def icu_vs_ward_job(spark, base):
    return icu_vs_ward(_t(spark, base, "admissions"), _t(spark, base, "icustays"))


def icu_stay_bands_job(spark, base):
    return icu_stay_bands(_t(spark, base, "icustays"))


def icu_summary_job(spark, base):
    t = _tables(spark, base)
    return icu_summary(t["admissions"], t["icustays"], t["patients"])


def diagnosis_pairs_job(spark, base):
    return diagnosis_pairs(_t(spark, base, "diagnoses_icd"))


def top_diagnoses_by_gender_job(spark, base):
    return top_diagnoses_by_gender(_t(spark, base, "diagnoses_icd"), _t(spark, base, "patients"))


def icu_readmissions_48h_job(spark, base):
    return icu_readmissions(_t(spark, base, "icustays"))


def icu_cohort_top_diagnoses_job(spark, base):
    return icu_cohort_top_diagnoses(_t(spark, base, "diagnoses_icd"), _t(spark, base, "icustays"))


def highest_rate_group_job(spark, base):
    return highest_rate_group(_t(spark, base, "admissions"))


def clinical_overview_job(spark, base):
    return clinical_overview(_tables(spark, base))


def clinical_null_profile_job(spark, base):
    return clinical_null_profile(_tables(spark, base))


def stay_length_describe_job(spark, base):
    return profile.describe(with_los(_t(spark, base, "admissions")), "los_days", "admission_type")


def category_value_counts_job(spark, base):
    t = _tables(spark, base)
    return category_value_counts(t["patients"], t["admissions"], t["diagnoses_icd"])


def admission_type_gender_share_job(spark, base):
    return admission_type_gender_share(_t(spark, base, "admissions"), _t(spark, base, "patients"))


def stay_length_histogram_job(spark, base):
    return profile.histogram(with_los(_t(spark, base, "admissions")), "los_days", 30)


def age_box_stats_job(spark, base):
    t = _tables(spark, base)
    return age_box_stats(t["admissions"], t["patients"], t["icustays"])


def admissions_per_patient_job(spark, base):
    return admissions_per_patient(_t(spark, base, "admissions"))


def codes_per_patient_job(spark, base):
    return codes_per_patient(_t(spark, base, "diagnoses_icd"))


def diagnoses_per_admission_by_type_job(spark, base):
    return diagnoses_per_admission_by_type(_t(spark, base, "diagnoses_icd"), _t(spark, base, "admissions"))


def stay_quantiles_approx_job(spark, base):
    return profile.approx_quartiles(with_los(_t(spark, base, "admissions")), "los_days", "admission_type")


def icu_priority_tiers_job(spark, base):
    t = _tables(spark, base)
    return icu_priority_tiers(icu_rows(t["icustays"], t["admissions"], t["patients"]), t["diagnoses_icd"], t["admissions"])


# --------------------------------------------------------------------------- reference SQL (DuckDB)

LOS_SQL = "date_diff('microsecond', admittime, dischtime) / 86400000000.0"
ICU_LOS_SQL = "date_diff('microsecond', intime, outtime) / 86400000000.0"

AGE_BAND_SQL = """CASE WHEN anchor_age > 0 AND anchor_age <= 18 THEN '0-18'
     WHEN anchor_age > 18 AND anchor_age <= 35 THEN '19-35'
     WHEN anchor_age > 35 AND anchor_age <= 50 THEN '36-50'
     WHEN anchor_age > 50 AND anchor_age <= 65 THEN '51-65'
     WHEN anchor_age > 65 AND anchor_age <= 80 THEN '66-80'
     WHEN anchor_age > 80 AND anchor_age <= 100 THEN '80+' END"""

ICU_ROWS_CTE = f"""
icu AS (
    SELECT s.stay_id, s.subject_id, s.hadm_id, {ICU_LOS_SQL} AS icu_los_days,
           a.hospital_expire_flag, date_diff('microsecond', a.admittime, a.dischtime) / 86400000000.0 AS hospital_los_days,
           p.anchor_age, p.gender
    FROM icustays s JOIN admissions a ON a.hadm_id = s.hadm_id JOIN patients p ON p.subject_id = s.subject_id
),
flagged AS (
    SELECT a.*, {LOS_SQL} AS los_days, a.hadm_id IN (SELECT hadm_id FROM icustays) AS had_icu
    FROM admissions a
)"""

MORTALITY_BY_ADMISSION_TYPE_SQL = """
SELECT admission_type, CAST(sum(hospital_expire_flag) AS BIGINT) AS deaths, count(*) AS cases,
       100.0 * sum(hospital_expire_flag) / count(*) AS death_rate_percent
FROM admissions GROUP BY admission_type
UNION ALL
SELECT 'ALL', CAST(sum(hospital_expire_flag) AS BIGINT), count(*), 100.0 * sum(hospital_expire_flag) / count(*)
FROM admissions"""

ICU_MORTALITY_BY_AGE_BAND_SQL = "WITH " + ICU_ROWS_CTE + f"""
SELECT age_band, CAST(sum(hospital_expire_flag) AS BIGINT) AS deaths, count(*) AS stays,
       100.0 * sum(hospital_expire_flag) / count(*) AS death_rate_percent
FROM (SELECT *, {AGE_BAND_SQL} AS age_band FROM icu)
WHERE age_band IS NOT NULL GROUP BY age_band"""

MORTALITY_BY_DIAGNOSIS_SQL = """
SELECT d.icd_code, d.icd_version, count(*) AS cases, CAST(sum(a.hospital_expire_flag) AS BIGINT) AS deaths,
       100.0 * sum(a.hospital_expire_flag) / count(*) AS death_rate_percent
FROM diagnoses_icd d JOIN admissions a ON a.hadm_id = d.hadm_id
WHERE d.icd_code IS NOT NULL
GROUP BY d.icd_code, d.icd_version HAVING count(*) >= 5
ORDER BY death_rate_percent DESC, cases DESC, icd_code"""

STAY_BY_DIAGNOSIS_SQL = f"""
SELECT icd_code, icd_version, count(*) AS cases, avg(los_days) AS mean_los_days,
       quantile_cont(los_days, 0.5) AS median_los_days
FROM (SELECT d.icd_code, d.icd_version, {LOS_SQL} AS los_days
      FROM diagnoses_icd d JOIN admissions a ON a.hadm_id = d.hadm_id WHERE d.icd_code IS NOT NULL)
WHERE los_days IS NOT NULL
GROUP BY icd_code, icd_version HAVING count(*) >= 5
ORDER BY mean_los_days DESC, icd_code"""

ICU_VS_WARD_SQL = "WITH " + ICU_ROWS_CTE + """,
agg AS (
    SELECT count(*) AS admissions, count(*) FILTER (WHERE had_icu) AS icu_admissions,
           100.0 * avg(hospital_expire_flag) FILTER (WHERE had_icu) AS icu_death_rate_percent,
           100.0 * avg(hospital_expire_flag) FILTER (WHERE NOT had_icu) AS ward_death_rate_percent,
           avg(los_days) FILTER (WHERE had_icu) AS icu_mean_los_days,
           avg(los_days) FILTER (WHERE NOT had_icu) AS ward_mean_los_days
    FROM flagged
)
SELECT admissions, icu_admissions, 100.0 * icu_admissions / admissions AS icu_share_percent,
       icu_death_rate_percent, ward_death_rate_percent,
       CASE WHEN ward_death_rate_percent <> 0 THEN icu_death_rate_percent / ward_death_rate_percent END AS rate_ratio,
       icu_mean_los_days, ward_mean_los_days
FROM agg"""

ICU_STAY_BANDS_SQL = f"""
WITH s AS (SELECT {ICU_LOS_SQL} AS los FROM icustays), n AS (SELECT count(*) AS total FROM s)
SELECT b.band, count(s.los) AS stays, 100.0 * count(s.los) / any_value(n.total) AS percent
FROM (VALUES ('short', NULL, 1.0), ('medium', 1.0, 7.0), ('long', 7.0, NULL)) b(band, lo, hi)
CROSS JOIN n
LEFT JOIN s ON (b.lo IS NULL OR s.los > b.lo) AND (b.hi IS NULL OR s.los <= b.hi)
GROUP BY b.band"""

ICU_SUMMARY_SQL = "WITH " + ICU_ROWS_CTE + """,
a AS (
    SELECT CAST(count(*) AS DOUBLE) AS total_admissions,
           CAST(count(*) FILTER (WHERE had_icu) AS DOUBLE) AS icu_admissions,
           100.0 * count(*) FILTER (WHERE had_icu) / count(*) AS icu_admission_rate,
           100.0 * avg(hospital_expire_flag) FILTER (WHERE NOT had_icu) AS non_icu_mortality_rate
    FROM flagged
),
s AS (
    SELECT avg(anchor_age) AS mean_icu_age,
           100.0 * sum(hospital_expire_flag) / count(*) AS icu_mortality_rate,
           avg(icu_los_days) AS mean_icu_los_days,
           avg(hospital_los_days) AS mean_hospital_los_days_icu,
           CAST(count(*) FILTER (WHERE icu_los_days <= 1) AS DOUBLE) AS short_stays,
           CAST(count(*) FILTER (WHERE icu_los_days > 1 AND icu_los_days <= 7) AS DOUBLE) AS medium_stays,
           CAST(count(*) FILTER (WHERE icu_los_days > 7) AS DOUBLE) AS long_stays
    FROM icu
)
SELECT metric, CAST(value AS DOUBLE) AS value FROM (UNPIVOT a ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL
SELECT metric, CAST(value AS DOUBLE) FROM (UNPIVOT s ON COLUMNS(*) INTO NAME metric VALUE value)"""

DIAGNOSIS_PAIRS_SQL = """
WITH c AS (SELECT hadm_id, icd_code, count(*) AS m FROM diagnoses_icd WHERE icd_code IS NOT NULL GROUP BY hadm_id, icd_code),
p AS (
    SELECT x.icd_code AS code_a, y.icd_code AS code_b, x.m * y.m AS w
    FROM c x JOIN c y ON x.hadm_id = y.hadm_id AND x.icd_code < y.icd_code
    UNION ALL
    SELECT icd_code, icd_code, m * (m - 1) // 2 FROM c WHERE m > 1
)
SELECT code_a, code_b, CAST(sum(w) AS BIGINT) AS together FROM p GROUP BY code_a, code_b
ORDER BY together DESC, code_a, code_b LIMIT 15"""

TOP_DIAGNOSES_BY_GENDER_SQL = """
WITH n AS (
    SELECT p.gender, d.icd_code, count(*) AS n
    FROM diagnoses_icd d JOIN patients p ON p.subject_id = d.subject_id
    WHERE p.gender IS NOT NULL AND d.icd_code IS NOT NULL GROUP BY p.gender, d.icd_code
)
SELECT gender, CAST(rank AS INTEGER) AS rank, icd_code, n FROM (
    SELECT *, row_number() OVER (PARTITION BY gender ORDER BY n DESC, icd_code) AS rank FROM n)
WHERE rank <= 10"""

ICU_READMISSIONS_48H_SQL = """
WITH s AS (
    SELECT *, lead(intime) OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS next_in FROM icustays
),
f AS (
    SELECT next_in IS NOT NULL AND next_in >= outtime
           AND date_diff('microsecond', outtime, next_in) / 3600000000.0 <= 48 AS re
    FROM s WHERE outtime IS NOT NULL
)
SELECT count(*) AS stays, count(*) FILTER (WHERE re) AS readmitted,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE re) / count(*) END AS rate_percent
FROM f"""

ICU_COHORT_TOP_DIAGNOSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, icd_code, icd_version) AS INTEGER) AS rank, icd_code, icd_version, n
FROM (SELECT icd_code, icd_version, count(*) AS n FROM diagnoses_icd
      WHERE icd_code IS NOT NULL AND hadm_id IN (SELECT hadm_id FROM icustays)
      GROUP BY icd_code, icd_version)
ORDER BY n DESC, icd_code, icd_version LIMIT 10"""

HIGHEST_RATE_GROUP_SQL = """
WITH r AS (SELECT admission_type, 100.0 * avg(hospital_expire_flag) AS rate FROM admissions GROUP BY admission_type),
best AS (SELECT 'highest_death_rate' AS kind, CAST(NULL AS VARCHAR) AS "column", admission_type AS value, rate AS figure
         FROM r ORDER BY rate DESC, admission_type LIMIT 1),
long AS (UNPIVOT (SELECT admission_type, admission_location, discharge_location, insurance, race FROM admissions)
         ON COLUMNS(*) INTO NAME col VALUE value),
counts AS (SELECT col, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY col, value),
modes AS (SELECT 'mode' AS kind, col AS "column", value, CAST(n AS DOUBLE) AS figure FROM counts
          QUALIFY row_number() OVER (PARTITION BY col ORDER BY n DESC, value) = 1)
SELECT * FROM best UNION ALL SELECT * FROM modes"""

CLINICAL_OVERVIEW_SQL = """
SELECT 'patients' AS table_name, count(*) AS rows, count(DISTINCT subject_id) AS distinct_subjects,
       CAST(NULL AS BIGINT) AS distinct_admissions FROM patients
UNION ALL SELECT 'admissions', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM admissions
UNION ALL SELECT 'diagnoses_icd', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM diagnoses_icd
UNION ALL SELECT 'icustays', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM icustays"""


def _null_profile_sql() -> str:
    columns = {
        "patients": ["subject_id", "gender", "anchor_age", "dod"],
        "admissions": ["hadm_id", "subject_id", "admittime", "dischtime", "admission_type", "admission_location",
                       "discharge_location", "insurance", "race", "hospital_expire_flag"],
        "diagnoses_icd": ["subject_id", "hadm_id", "seq_num", "icd_code", "icd_version"],
        "icustays": ["stay_id", "subject_id", "hadm_id", "first_careunit", "intime", "outtime"],
    }
    parts = []
    for table, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, "
                f"count(*) AS rows FROM {table}"
            )
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH m AS ({body})
SELECT table_name, column_name, missing, round(100.0 * missing / rows, 2) AS missing_percent
FROM m WHERE missing > 0 ORDER BY missing_percent DESC, table_name, column_name"""


CLINICAL_NULL_PROFILE_SQL = _null_profile_sql()

STAY_LENGTH_DESCRIBE_SQL = f"""
WITH l AS (SELECT admission_type, {LOS_SQL} AS x FROM admissions),
g AS (SELECT admission_type, x FROM l UNION ALL SELECT 'ALL', x FROM l)
SELECT admission_type, count(x) AS n, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM g GROUP BY admission_type"""

CATEGORY_VALUE_COUNTS_SQL = """
WITH v AS (
    SELECT 'patients.gender' AS source, gender AS value FROM patients
    UNION ALL SELECT 'admissions.admission_type', admission_type FROM admissions
    UNION ALL SELECT 'admissions.admission_location', admission_location FROM admissions
    UNION ALL SELECT 'admissions.discharge_location', discharge_location FROM admissions
    UNION ALL SELECT 'admissions.insurance', insurance FROM admissions
    UNION ALL SELECT 'admissions.race', race FROM admissions
    UNION ALL SELECT 'diagnoses_icd.icd_chapter', substring(icd_code, 1, 1) FROM diagnoses_icd
),
c AS (SELECT source, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY source, value)
SELECT source, value, n, 100.0 * n / sum(n) OVER (PARTITION BY source) AS percent FROM c"""

ADMISSION_TYPE_GENDER_SHARE_SQL = """
WITH j AS (SELECT a.admission_type, p.gender FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
           WHERE p.gender IS NOT NULL),
t AS (SELECT DISTINCT admission_type FROM j), g AS (SELECT DISTINCT gender FROM j),
c AS (SELECT admission_type, gender, count(*) AS n FROM j GROUP BY ALL),
tot AS (SELECT admission_type, count(*) AS total FROM j GROUP BY ALL)
SELECT t.admission_type, g.gender, 100.0 * coalesce(c.n, 0) / tot.total AS share_percent
FROM t CROSS JOIN g JOIN tot ON tot.admission_type = t.admission_type
LEFT JOIN c ON c.admission_type = t.admission_type AND c.gender = g.gender"""

STAY_LENGTH_HISTOGRAM_SQL = f"""
WITH l AS (SELECT {LOS_SQL} AS x FROM admissions WHERE dischtime IS NOT NULL AND admittime IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM l),
b AS (SELECT CASE WHEN r.w > 0 THEN least(CAST(floor((x - r.lo) / r.w) AS BIGINT) + 1, 30) ELSE 1 END AS bin FROM l, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, r.lo + (i - 1) * r.w AS lower, r.lo + i * r.w AS upper, coalesce(c.n, 0) AS n
FROM range(1, 31) t(i) CROSS JOIN r LEFT JOIN c ON c.bin = i"""

AGE_BOX_STATS_SQL = """
WITH j AS (SELECT a.hadm_id IN (SELECT hadm_id FROM icustays) AS had_icu, CAST(p.anchor_age AS DOUBLE) AS age
           FROM admissions a JOIN patients p ON p.subject_id = a.subject_id WHERE p.anchor_age IS NOT NULL),
q AS (SELECT had_icu, count(*) AS n, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM j GROUP BY had_icu),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(age) FROM j WHERE j.had_icu = q.had_icu AND age >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             (SELECT max(age) FROM j WHERE j.had_icu = q.had_icu AND age <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q)
SELECT had_icu, n, q1, median, q3, iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM j WHERE j.had_icu = w.had_icu AND (age < w.lower_whisker OR age > w.upper_whisker)) AS outliers
FROM w"""

ADMISSIONS_PER_PATIENT_SQL = """
SELECT n_admissions, count(*) AS patients
FROM (SELECT subject_id, count(*) AS n_admissions FROM admissions GROUP BY subject_id) GROUP BY n_admissions"""

CODES_PER_PATIENT_SQL = """
SELECT subject_id, count(DISTINCT icd_code) AS distinct_codes, count(DISTINCT icd_code) >= 20 AS many_codes
FROM diagnoses_icd GROUP BY subject_id"""

DIAGNOSES_PER_ADMISSION_BY_TYPE_SQL = """
SELECT a.admission_type, count(*) AS admissions, avg(n) AS mean_diagnoses, quantile_cont(n, 0.5) AS median_diagnoses
FROM (SELECT hadm_id, count(*) AS n FROM diagnoses_icd GROUP BY hadm_id) d JOIN admissions a ON a.hadm_id = d.hadm_id
GROUP BY a.admission_type"""


def decode_diagnoses(diagnoses: DataFrame, dictionary: DataFrame, broadcast_limit: int = 5_000_000) -> DataFrame:
    """Diagnosis rows with the dictionary title for their code and version (NULL when none).

    The dictionary is a bounded code list; it is broadcast once its row count is checked.
    """
    keys = ["icd_code", "icd_version"]
    d = dictionary.select(*keys, "long_title").dropDuplicates(keys)
    if d.count() <= broadcast_limit:
        d = F.broadcast(d)
    return diagnoses.join(d, keys, "left").withColumn("has_title", F.col("long_title").isNotNull())


def untitled_codes(decoded: DataFrame) -> DataFrame:
    """Rows and distinct codes without a title, per code version."""
    return decoded.where(~F.col("has_title")).groupBy("icd_version").agg(
        F.count(F.lit(1)).alias("rows_without_title"), F.count_distinct("icd_code").alias("codes_without_title")
    )
