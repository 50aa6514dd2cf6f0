"""Named jobs over a folder of credit tables, each a function of (spark, tables_dir).

The folder holds one Parquet table per name (application_train.parquet, bureau_credits.parquet,
...). Jobs that store stage tables put them under the session's shared folder
(spark.checkpoint.dir), in a sub-folder derived from the tables folder and the job name.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwright.functions.columns import col, is_numeric
from loanwright.functions.hashing import in_holdout
from loanwright.operators import clean, drift, health, impute, metrics, profile, rollup, schema, sketches, slices, thresholds
from loanwright.operators.arrears import arrears_features as arrears
from loanwright.operators.decorrelate import fit_group_shifts
from loanwright.operators.decorrelate import remove_correlation as decorrelate
from loanwright.operators.model import feature_columns, train_and_score
from loanwright.plans import jobs, retraining
from loanwright.plans.stages import StageStore, input_fingerprint, shared_folder
from loanwright.sources import drops as drop_io
from loanwright.sources.tables import read_table, write_table

KEY = "SK_ID_CURR"
CONTRACT_STATUSES = ["Approved", "Canceled", "Refused", "Unused offer"]
CREDIT_STATES = ["Active", "Closed", "Sold", "Bad debt"]
BALANCE_STATUSES = ["C", "X", "0", "1", "2", "3", "4", "5"]
AUDITED_FEATURES = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def work_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/loanwright/{tag}/{job}"


def _store(spark: SparkSession, tables_dir: str, job: str, inputs: list[str] | None = None) -> StageStore:
    fp = input_fingerprint(spark, [f"{tables_dir}/{n}.parquet" for n in inputs]) if inputs else ""
    return StageStore(spark, work_dir(spark, tables_dir, job), fp)


def _children(spark, d):
    return {c.stage: rollup.rollup_features(read_table(spark, c.path), KEY, c.prefix) for c in jobs.credit_children(d)}


def reusable(df: DataFrame) -> DataFrame:
    """Store a derived table as Parquet in the shared folder before several passes read it.

    Each pass then reads only the columns that it needs instead of repeating the joins, and a
    lost executor does not send the recovery back to the sources."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/loanwright/derived/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def merged_training(spark: SparkSession, d: str, reuse: bool = False) -> DataFrame:
    """The cleaned training applications with all three child feature tables attached."""
    base = jobs.clean_applications(table(spark, d, "application_train"))
    out = rollup.join_features(base, list(_children(spark, d).values()), KEY)
    return reusable(out) if reuse else out


def test_features(spark: SparkSession, d: str, reuse: bool = False) -> DataFrame:
    """The same wide table for the applicants still to be scored."""
    base = jobs.clean_applications(table(spark, d, "application_test"))
    out = rollup.join_features(base, list(_children(spark, d).values()), KEY)
    return reusable(out) if reuse else out


def _scored(spark, d):
    return metrics.scored_set(table(spark, d, "model_scores"), table(spark, d, "application_train"))


# Roll-ups and joins


def entity_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Monthly bureau balances rolled up per credit: five statistics of each measure."""
    return rollup.rollup_features(table(spark, d, "bureau_balance"), "SK_ID_BUREAU", "BUREAU_BALANCE")


def left_feature_join(spark: SparkSession, d: str) -> DataFrame:
    """Applicants to score with their earlier-application features; every applicant kept once."""
    prev = rollup.rollup_features(table(spark, d, "prev_applications"), KEY, "PREV_APP")
    return rollup.join_features(table(spark, d, "application_test"), [prev], KEY)


def aggregate_and_merge(spark: SparkSession, d: str) -> DataFrame:
    """Raw training applications with bureau-credit features, rolled up and joined in one step."""
    return rollup.aggregate_and_merge(table(spark, d, "application_train"), table(spark, d, "bureau_credits"), KEY, "BUREAU")


def late_payment_features(spark: SparkSession, d: str) -> DataFrame:
    """Per applicant: statistics of days paid after the due day, and of the late flag."""
    return rollup.late_payment_features(table(spark, d, "installments_payments"))


def arrears_features(spark: SparkSession, d: str) -> DataFrame:
    """Per applicant: what was overdue on the application day, partial payments added up."""
    return arrears(table(spark, d, "installments_payments"))


def status_count_features(spark: SparkSession, d: str) -> DataFrame:
    """Per applicant: earlier applications counted by contract status."""
    return rollup.category_counts(table(spark, d, "prev_applications"), KEY, "NAME_CONTRACT_STATUS", CONTRACT_STATUSES, "PREV_APP")


def bureau_active_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per applicant: bureau credits counted by state (active, closed, sold, bad debt)."""
    return rollup.category_counts(table(spark, d, "bureau_credits"), KEY, "CREDIT_ACTIVE", CREDIT_STATES, "BUREAU")


# Every credit type that the bureau reports.
CREDIT_TYPES = [
    "Consumer credit",
    "Credit card",
    "Car loan",
    "Mortgage",
    "Microloan",
    "Loan for business development",
    "Another type of loan",
    "Unknown type of loan",
    "Loan for working capital replenishment",
    "Cash loan (non-earmarked)",
    "Real estate loan",
    "Loan for the purchase of equipment",
    "Loan for purchase of shares (margin lending)",
    "Interbank credit",
    "Mobile operator loan",
]


def bureau_credit_type_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per applicant: bureau credits counted by type, to see what kind of debt they carry."""
    return rollup.category_counts(table(spark, d, "bureau_credits"), KEY, "CREDIT_TYPE", CREDIT_TYPES, "BUREAU")


def multi_table_features(spark: SparkSession, d: str) -> DataFrame:
    """Monthly balances carried up through their credits to per-applicant statistics."""
    return rollup.rollup_through(
        table(spark, d, "bureau_balance"), table(spark, d, "bureau_credits"), "SK_ID_BUREAU", KEY, "BUREAU_BALANCE", "BUREAU"
    )


def bureau_balance_status_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per applicant: monthly bureau statuses counted over all of their credits."""
    return rollup.counts_through(
        table(spark, d, "bureau_balance"),
        table(spark, d, "bureau_credits"),
        "SK_ID_BUREAU",
        KEY,
        "STATUS",
        BALANCE_STATUSES,
        "BUREAU_BALANCE_STATUS",
    )


def feature_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per child table: training rows with and without child rows, and child keys with no applicant."""
    children = {n: table(spark, d, n) for n in ("bureau_credits", "prev_applications", "installments_payments")}
    return rollup.feature_coverage(table(spark, d, "application_train"), children, KEY)


def numeric_measures(spark: SparkSession, d: str) -> DataFrame:
    """Per child table: the columns a roll-up aggregates (from the schemas alone)."""
    tables = {n: table(spark, d, n) for n in ("bureau_credits", "prev_applications", "installments_payments")}
    return rollup.measures_frame(spark, tables, KEY)


def required_columns(spark: SparkSession, d: str) -> DataFrame:
    """Whether each input has the columns the daily run needs, and whether they are numeric."""
    needs = [
        ("application_train", "DAYS_EMPLOYED"),
        ("application_train", "TARGET"),
        ("application_train", "CODE_GENDER"),
        ("application_train", KEY),
        ("bureau_credits", KEY),
        ("prev_applications", KEY),
        ("installments_payments", KEY),
    ]
    rows = []
    for t, c in needs:
        fields = {f.name: f.dataType for f in table(spark, d, t).schema.fields}
        rows.append((t, c, c in fields, c in fields and is_numeric(fields[c])))
    return spark.createDataFrame(rows, "table string, column string, present boolean, numeric boolean")


def test_feature_table(spark: SparkSession, d: str) -> DataFrame:
    """The wide feature table for the applicants still to be scored."""
    return test_features(spark, d)


def table_shapes(spark: SparkSession, d: str) -> DataFrame:
    """Row and column counts of the three feature tables and the merged table."""
    feats = _children(spark, d)
    base = jobs.clean_applications(table(spark, d, "application_train"))
    merged = rollup.join_features(base, list(feats.values()), KEY)
    parts = [*feats.items(), ("merge_features", merged)]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        out = one if out is None else out.unionByName(one)
    return out


# Cleaning and imputation


def sentinel_to_null(spark: SparkSession, d: str) -> DataFrame:
    """Training applications with the employment-days sentinel set to NULL."""
    return clean.null_sentinels(table(spark, d, "application_train"), clean.EMPLOYMENT_SENTINELS)


def sentinel_count(spark: SparkSession, d: str) -> DataFrame:
    """How many employment-days values the sentinel replacement turns into NULL."""
    return clean.count_sentinels(table(spark, d, "application_train"), clean.EMPLOYMENT_SENTINELS)


def prev_sentinels_to_null(spark: SparkSession, d: str) -> DataFrame:
    """Earlier applications with the no-date sentinel set to NULL in due and termination days."""
    return clean.null_sentinels(table(spark, d, "prev_applications"), clean.PREVIOUS_APPLICATION_SENTINELS)


def empty_columns(spark: SparkSession, d: str) -> DataFrame:
    """Training columns that hold no value at all."""
    return clean.empty_columns(table(spark, d, "application_train"))


def clean_then_impute(spark: SparkSession, d: str) -> DataFrame:
    """Employment days with the sentinel nulled, then filled with the exact median of the rest."""
    cleaned = clean.null_sentinels(table(spark, d, "application_train"), clean.EMPLOYMENT_SENTINELS)
    return impute.apply_fills(cleaned, impute.fit_fills(cleaned, ["DAYS_EMPLOYED"]), widen_only_gaps=False)


def impute_median(spark: SparkSession, d: str) -> DataFrame:
    """Training applications with numeric gaps filled by exact medians."""
    return impute.impute_median(table(spark, d, "application_train"))


def impute_mode(spark: SparkSession, d: str) -> DataFrame:
    """Training applications with non-numeric gaps filled by modes."""
    return impute.impute_mode(table(spark, d, "application_train"))


def impute_table(spark: SparkSession, d: str) -> DataFrame:
    """Training applications with every gap filled: medians for numbers, modes otherwise."""
    return impute.impute(table(spark, d, "application_train"))


def column_medians(spark: SparkSession, d: str) -> DataFrame:
    """Exact median of every numeric training column."""
    return impute.column_medians(table(spark, d, "application_train"))


def column_modes(spark: SparkSession, d: str) -> DataFrame:
    """Most frequent value of every non-numeric training column, with its count."""
    return impute.column_modes(table(spark, d, "application_train"))


def fit_fill_values(spark: SparkSession, d: str) -> DataFrame:
    """Fill values learned on the training applications, for use on other tables."""
    fills = impute.fit_fills(table(spark, d, "application_train"), exclude=[KEY, "TARGET"])
    return impute.fills_frame(spark, fills)


def apply_fills_to_test(spark: SparkSession, d: str) -> DataFrame:
    """Applicants to score with gaps filled by values learned on the training table."""
    fills = impute.fit_fills(table(spark, d, "application_train"), exclude=[KEY, "TARGET"])
    return impute.apply_fills(table(spark, d, "application_test"), fills)


def impute_wide_table(spark: SparkSession, d: str) -> DataFrame:
    """The merged training feature table with every gap filled."""
    return impute.impute(merged_training(spark, d, reuse=True))


def impute_test_features(spark: SparkSession, d: str) -> DataFrame:
    """The to-score feature table filled with values learned on the merged training table."""
    fills = impute.fit_fills(merged_training(spark, d, reuse=True), exclude=[KEY, "TARGET"])
    return impute.apply_fills(test_features(spark, d), fills)


def baseline_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Training applications with a reproducible MD5 coin-flip prediction per applicant."""
    return metrics.with_baseline_predictions(table(spark, d, "application_train"), KEY, 42)


# Files: drops, stage tables


def _landing(spark, d):
    return table(spark, d, "landing_files")


def csv_scan(spark: SparkSession, d: str) -> DataFrame:
    """Records of the plain CSV drops, typed from their values."""
    return drop_io.read_drops(_landing(spark, d), kinds=["csv"])


def archive_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Records of the wanted CSV member of every zip drop, typed from their values."""
    return drop_io.read_drops(_landing(spark, d), kinds=["zip"])


def csv_column_types(spark: SparkSession, d: str) -> DataFrame:
    """The type each drop column takes, decided from all its values before any record is typed."""
    return drop_io.drop_column_types(_landing(spark, d))


def archive_members(spark: SparkSession, d: str) -> DataFrame:
    """Every member of every zip drop, with its size and whether the ingest wants it."""
    return drop_io.archive_members(_landing(spark, d))


def landing_ingest(spark: SparkSession, d: str) -> DataFrame:
    """All drops unpacked, read and typed, stored in the raw zone (replacing an earlier run)."""
    raw = drop_io.read_drops(_landing(spark, d))
    return write_table(raw, f"{work_dir(spark, d, 'landing_ingest')}/raw_applications")


def _all_drops(spark, d):
    """Drops of the landing folder and of the partner lenders."""
    return _landing(spark, d).unionByName(table(spark, d, "partner_drops"))


def landing_duplicate_drops(spark: SparkSession, d: str) -> DataFrame:
    """Drops delivered again under another name, with the records each would load twice."""
    return drop_io.repeated_drop_records(_all_drops(spark, d))


def training_set_refresh(spark: SparkSession, d: str) -> DataFrame:
    """The training applications with those newly delivered, each applicant once, stored."""
    store = _store(spark, d, "training_set_refresh")
    return jobs.refresh_training_set(table(spark, d, "application_train"), _all_drops(spark, d), store, KEY)


# What a delivered application says about its applicant.
RECORD_SCHEMA = """SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, AMT_INCOME_TOTAL double,
AMT_CREDIT double, AMT_ANNUITY double, NAME_INCOME_TYPE string, DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, OCCUPATION_TYPE string,
ORGANIZATION_TYPE string, EXT_SOURCE_2 double, EXT_SOURCE_3 double, LEGACY_SCORE double"""


def applicant_record_history(spark: SparkSession, d: str) -> DataFrame:
    """Every version of each delivered application with its time, to rebuild the data of any past day."""
    store = _store(spark, d, "applicant_record_history", ["landing_files", "partner_drops"])
    return jobs.record_history(_all_drops(spark, d), StructType.fromDDL(RECORD_SCHEMA), store, KEY)


def load_table(spark: SparkSession, d: str) -> DataFrame:
    """A stage table loaded by path: Parquet as stored, anything else as CSV."""
    return read_table(spark, f"{d}/application_train.parquet")


def stage_sink(spark: SparkSession, d: str) -> DataFrame:
    """The training applications stored at a stage path (replacing what is there) and read back."""
    return write_table(table(spark, d, "application_train"), f"{work_dir(spark, d, 'stage_sink')}/stage/application_train")


# Stored stages of the daily run


def clean_job(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned training applications stored as a stage table, with the replacement count logged."""
    target = f"{work_dir(spark, d, 'clean_job')}/cleaned_applications"
    return jobs.clean_job(spark, f"{d}/application_train.parquet", target)


def _feature_stage(spark, d, stage):
    child = next(c for c in jobs.credit_children(d) if c.stage == stage)
    store = _store(spark, d, stage)
    feats = jobs.child_features(spark, child, KEY)
    return store.write(jobs.base_keys(spark, KEY) if feats is None else feats, stage, KEY)


def bureau_features(spark: SparkSession, d: str) -> DataFrame:
    """Bureau-credit features per applicant, stored as a stage table."""
    return _feature_stage(spark, d, "bureau_features")


def previous_application_features(spark: SparkSession, d: str) -> DataFrame:
    """Earlier-application features per applicant, stored as a stage table."""
    return _feature_stage(spark, d, "previous_application_features")


def previous_application_clean_features(spark: SparkSession, d: str) -> DataFrame:
    """Earlier-application features without the no-date marker, which would dominate day features."""
    features = rollup.rollup_features(prev_sentinels_to_null(spark, d), KEY, "PREV_APP")
    return _store(spark, d, "previous_application_clean_features").write(features, "previous_application_clean_features")


def installment_features(spark: SparkSession, d: str) -> DataFrame:
    """Payment features per applicant, stored as a stage table."""
    return _feature_stage(spark, d, "installment_features")


def merge_features(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned training applications joined to all three feature tables, stored."""
    store = _store(spark, d, "merge_features")
    cleaned = jobs.clean_applications(table(spark, d, "application_train"))
    return jobs.build_features(
        spark, store, lambda: store.write(cleaned, "cleaned_applications", KEY), jobs.credit_children(d), KEY
    )["merged_features"]


DAILY_INPUTS = ["application_train", "bureau_credits", "prev_applications", "installments_payments"]


def feature_audit_job(spark: SparkSession, d: str) -> DataFrame:
    """The daily run: clean, roll up, merge, add baseline predictions, audit by gender."""
    store = _store(spark, d, "feature_audit_job")
    return jobs.feature_audit_job(spark, f"{d}/application_train.parquet", jobs.credit_children(d), store, KEY)


def feature_job_restart(spark: SparkSession, d: str) -> DataFrame:
    """The daily run with resumable stages: stages already built from these inputs are reused."""
    store = _store(spark, d, "feature_job_restart", DAILY_INPUTS)
    return jobs.feature_audit_job(spark, f"{d}/application_train.parquet", jobs.credit_children(d), store, KEY)


def schema_check_job(spark: SparkSession, d: str) -> DataFrame:
    """Profile and schema of the training table, then the anomalies of the table to score."""
    store = _store(spark, d, "schema_check_job")
    return jobs.schema_check_job(spark, table(spark, d, "application_train"), store, table(spark, d, "application_test"))


# Profiles, schemas and drift


def profile_numeric(spark: SparkSession, d: str) -> DataFrame:
    """Counts, moments, zeros, min, exact median and max of every numeric training column."""
    return profile.profile_numeric(table(spark, d, "application_train"))


def profile_strings(spark: SparkSession, d: str) -> DataFrame:
    """Counts, distinct values and mean length of every string training column."""
    return profile.profile_strings(table(spark, d, "application_train"))


def profile_top_values(spark: SparkSession, d: str) -> DataFrame:
    """The twenty most frequent values of every string training column."""
    return profile.top_values(table(spark, d, "application_train"), k=20)


def profile_histograms(spark: SparkSession, d: str) -> DataFrame:
    """Equal-width and equal-count buckets of every numeric training column."""
    return profile.histograms(table(spark, d, "application_train"))


def infer_schema(spark: SparkSession, d: str) -> DataFrame:
    """The schema inferred from the training applications, stored for later validation."""
    inferred = schema.infer_schema(table(spark, d, "application_train"))
    return schema.write_schema(inferred, f"{work_dir(spark, d, 'infer_schema')}/training_schema")


def validate_schema(spark: SparkSession, d: str) -> DataFrame:
    """How the applications to score break the training schema: one row per column and kind."""
    inferred = schema.infer_schema(table(spark, d, "application_train"))
    return schema.validate(table(spark, d, "application_test"), inferred)


def anomaly_report(spark: SparkSession, d: str) -> DataFrame:
    """One line per failing column of the applications to score, naming its anomaly kinds."""
    return schema.anomaly_report(validate_schema(spark, d))


def wide_table_profile(spark: SparkSession, d: str) -> DataFrame:
    """Numeric profile of the merged training feature table."""
    return profile.profile_numeric(merged_training(spark, d, reuse=True))


def wide_table_schema(spark: SparkSession, d: str) -> DataFrame:
    """The schema inferred from the merged training feature table, stored."""
    inferred = schema.infer_schema(merged_training(spark, d, reuse=True))
    return schema.write_schema(inferred, f"{work_dir(spark, d, 'wide_table_schema')}/wide_schema")


def validate_test_features(spark: SparkSession, d: str) -> DataFrame:
    """How the to-score feature table breaks the wide training schema."""
    inferred = schema.infer_schema(merged_training(spark, d, reuse=True))
    return schema.validate(test_features(spark, d, reuse=True), inferred)


def categorical_drift(spark: SparkSession, d: str) -> DataFrame:
    """Largest difference of value shares per shared string column, training versus to-score."""
    return drift.categorical_drift(table(spark, d, "application_train"), table(spark, d, "application_test"))


def numeric_drift(spark: SparkSession, d: str) -> DataFrame:
    """Jensen-Shannon divergence over shared equal-width bins per shared numeric column."""
    return drift.numeric_drift(table(spark, d, "application_train"), table(spark, d, "application_test"))


def approx_column_medians(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median of every numeric payment column, within a stated rank error."""
    return sketches.approx_medians(table(spark, d, "installments_payments"))


def approx_quantile_histograms(spark: SparkSession, d: str) -> DataFrame:
    """Approximate decile boundaries of every numeric payment column."""
    return sketches.approx_deciles(table(spark, d, "installments_payments"))


def approx_distinct_counts(spark: SparkSession, d: str) -> DataFrame:
    """Approximate number of distinct values of every payment column."""
    return sketches.approx_distinct(table(spark, d, "installments_payments"))


# Model evaluation


def overall_accuracy(spark: SparkSession, d: str) -> DataFrame:
    """Scored events and the share predicted right."""
    return metrics.overall_accuracy(_scored(spark, d))


def overall_false_positive_rate(spark: SparkSession, d: str) -> DataFrame:
    """Non-defaulting scored events, those predicted to default, and their share."""
    return metrics.overall_false_positive_rate(_scored(spark, d))


def metrics_by_group(spark: SparkSession, d: str) -> DataFrame:
    """Confusion counts, accuracy and false-positive rate per gender."""
    return metrics.group_metrics(_scored(spark, d))


def metric_disparity(spark: SparkSession, d: str) -> DataFrame:
    """Largest gap between gender groups per metric, flagged above 0.05."""
    return metrics.disparity(_scored(spark, d), threshold=0.05, min_group_size=1)


def bias_audit(spark: SparkSession, d: str) -> DataFrame:
    """Overall and per-gender accuracy and false-positive rate, with gaps and flags."""
    return metrics.audit(_scored(spark, d), threshold=0.05, min_group_size=1)


def bias_audit_by_model_version(spark: SparkSession, d: str) -> DataFrame:
    """The gender audit run separately for each model version."""
    return metrics.audit(_scored(spark, d), threshold=0.05, min_group_size=1, by=["model_version"])


def metrics_by_week(spark: SparkSession, d: str) -> DataFrame:
    """Accuracy and false-positive rate per Monday-started UTC week, overall and per gender."""
    return metrics.metrics_by_period(_scored(spark, d), metrics.week_start(F.col("scored_at")), "week_start")


def score_calibration_by_week(spark: SparkSession, d: str) -> DataFrame:
    """Per model version, week and score bin: mean score against the observed default rate."""
    people = table(spark, d, "application_train")
    return metrics.calibration_by_week(table(spark, d, "model_scores"), people)


def score_drift_by_week(spark: SparkSession, d: str) -> DataFrame:
    """Per model version and week: drift of the score distribution from the version's first week."""
    events = metrics.first_arrivals(table(spark, d, "model_scores"))
    out = drift.score_drift(events, metrics.week_start(F.col("scored_at")), threshold=0.05)
    return out.select(F.col("period").alias("week_start"), "model_version", "n", "js_divergence", "flag")


def feature_drift_by_week(spark: SparkSession, d: str) -> DataFrame:
    """Per week and attribute: how far the scored applicants differ from the training population."""
    train, test = table(spark, d, "application_train").dropDuplicates([KEY]), table(spark, d, "application_test")
    kinds = {f.name: is_numeric(f.dataType) for f in test.schema.fields}
    shared = [f.name for f in train.schema.fields if f.name != KEY and kinds.get(f.name) == is_numeric(f.dataType)]
    known = train.select(KEY, *shared).unionByName(test.join(train.select(KEY), KEY, "left_anti").select(KEY, *shared))
    events = metrics.first_arrivals(table(spark, d, "model_scores").select("score_id", "ingested_at", "scored_at", KEY))
    scored = events.select(metrics.week_start(F.col("scored_at")).alias("week_start"), KEY).join(known, KEY)
    return drift.feature_drift(train, scored, "week_start", shared)


def model_health_report(spark: SparkSession, d: str) -> DataFrame:
    """Per model version and week: failed scores, drift and loss of accuracy, with warnings logged."""
    return health.log_warnings(health.health_report(table(spark, d, "model_scores"), table(spark, d, "application_train")))


def model_version_comparison(spark: SparkSession, d: str) -> DataFrame:
    """Each pair of model versions compared on the applicants that both have scored."""
    return metrics.compare_versions(table(spark, d, "model_scores"), table(spark, d, "application_train"))


def fair_thresholds(spark: SparkSession, d: str) -> DataFrame:
    """Per model version and gender: the score threshold that keeps false positives at the overall rate.

    The thresholds and every scored event with its new prediction are stored."""
    scored = reusable(_scored(spark, d).where("SCORE IS NOT NULL AND NOT isnan(SCORE)"))
    store = _store(spark, d, "fair_thresholds")
    found = store.write(thresholds.fair_thresholds(scored), "thresholds")
    store.write(thresholds.apply_thresholds(scored, found), "fair_predictions")
    return found


def weak_slices(spark: SparkSession, d: str) -> DataFrame:
    """Applicant groups, by one attribute or two, where a model version is clearly less accurate than overall."""
    people = slices.with_value_groups(table(spark, d, "application_train").dropDuplicates([KEY]), [KEY, "TARGET"])
    scores = table(spark, d, "model_scores").select("score_id", "ingested_at", "model_version", "PREDICTION", KEY)
    events = metrics.first_arrivals(scores).where("PREDICTION IS NOT NULL").select("model_version", "PREDICTION", KEY)
    return slices.weak_slices(reusable(events.join(people, KEY)), [c for c in people.columns if c not in (KEY, "TARGET")])


def feature_information_value(spark: SparkSession, d: str) -> DataFrame:
    """How well each feature of the merged training table separates defaulted from repaid loans."""
    base = jobs.clean_applications(table(spark, d, "application_train").dropDuplicates([KEY]))
    merged = reusable(rollup.join_features(base, list(_children(spark, d).values()), KEY))
    return slices.information_value(merged, [c for c in merged.columns if c not in (KEY, "TARGET")])


def remove_correlation(spark: SparkSession, d: str) -> DataFrame:
    """Six applicant features with their linear dependence on gender removed."""
    return decorrelate(table(spark, d, "application_train"), "CODE_GENDER", AUDITED_FEATURES, 1.0, keep=[KEY, "TARGET"])


def default_risk_model(spark: SparkSession, d: str) -> DataFrame:
    """Default-risk scores for held-out training applicants from a model fit on the rest."""
    merged = merged_training(spark, d, reuse=True)
    hold = in_holdout(col(KEY), 42, "01")
    scored = train_and_score(merged.where(~hold), merged.where(hold).dropDuplicates([KEY]), KEY, "TARGET")
    return scored


def mitigated_default_model(spark: SparkSession, d: str) -> DataFrame:
    """Default-risk scores for held-out applicants from features freed of their dependence on gender."""
    merged = merged_training(spark, d, reuse=True)
    hold = in_holdout(col(KEY), 42, "01")
    train, held_out = merged.where(~hold), merged.where(hold).dropDuplicates([KEY])
    names = feature_columns(merged, KEY, "TARGET")
    freed = fit_group_shifts(train, "CODE_GENDER", names)
    return train_and_score(freed.apply(train, keep=[KEY, "TARGET"]), freed.apply(held_out, keep=[KEY]), KEY, "TARGET", names)


def score_test_applicants(spark: SparkSession, d: str) -> DataFrame:
    """Default-risk scores for the applicants to score, from a model fit on all labelled rows."""
    return train_and_score(merged_training(spark, d, reuse=True), test_features(spark, d), KEY, "TARGET")



def retrain_and_promote(spark: SparkSession, d: str) -> DataFrame:
    """A model trained on the refreshed training set against the deployed one, on held-out applicants."""
    store = _store(spark, d, "retrain_and_promote")
    known = table(spark, d, "application_train")
    refreshed = jobs.refresh_training_set(known, _all_drops(spark, d), store, KEY)
    features = [reusable(f) for f in _children(spark, d).values()]
    wide = reusable(rollup.join_features(jobs.clean_applications(refreshed), features, KEY))
    waiting = rollup.join_features(jobs.clean_applications(table(spark, d, "application_test")), features, KEY)
    held_out = known.where(in_holdout(col(KEY), 42, "01")).select(KEY)
    return retraining.retrain_and_promote(
        wide.join(held_out, KEY, "left_anti"), wide.join(held_out, KEY, "left_semi"), waiting, table(spark, d, "model_scores"), store, KEY
    )
