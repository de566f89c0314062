"""Relational, report and feature jobs. Each takes ``(spark, base_dir)``, reads the input tables
of ``base_dir`` and returns the result DataFrame (lazily, unless noted)."""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions import dates as dt
from fundscope.functions import text as tx
from fundscope.operators import distribution as dist
from fundscope.operators import encoders as enc
from fundscope.operators import rates
from fundscope.operators import rollups as ru
from fundscope.operators import stats as st
from fundscope.operators import textfeatures as tf
from fundscope.operators.drift import category_drift, number_drift
from fundscope.operators.folds import hashed_folds, stratified_folds as deal_folds
from fundscope.operators.history import prior_approvals
from fundscope.plans.inputs import FIVE_TEXTS, five_texts, labelled
from fundscope.session import checkpoint_root, work_dir
from fundscope.sources import stage, tables

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- ingest and rollups


def application_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read both application tables under the declared schema, collapse repeated labelled rows,
    tag the split and write one application table; returns the written table.

    The write overwrites the target, so a rerun (also after a stop) yields the same table.
    """
    train = tables.train_applications(spark, base_dir)
    test = tables.test_applications(spark, base_dir)
    combined = tables.combine_applications(train, test).select(*tables.APPLICATION_COLUMNS)
    target = out_dir or os.path.join(checkpoint_root(spark), "fundscope", "applications",
                                     stage.input_fingerprint(spark, [train, test], "applications"))
    written = stage.materialize(combined, target, reuse=False)
    counts = train.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")).first()
    log.info("application_ingest: dropped %d repeated labelled rows", counts["rows"] - counts["ids"])
    return written


def import_original_files(spark: SparkSession, files: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Load the original comma-separated files (table name -> path) of ``train_applications``,
    ``test_applications`` and ``resources`` into typed tables ``applications`` and ``resources`` under
    ``out_dir``; returns all application records, repeated ones included.

    Records that do not fit the declared types stay in the tables with the fields that do fit. Their
    text is kept in the tables' column ``rejected`` and their number is logged.
    """
    target = out_dir or work_dir(spark, "original_files")
    read = {name: tables.read_original(spark, path, name) for name, path in files.items()}
    train = read["train_applications"].withColumn("split", F.lit("train"))
    test = read["test_applications"].withColumn("split", F.lit("test"))
    loaded = {"applications": train.unionByName(test, allowMissingColumns=True).select(*tables.APPLICATION_COLUMNS, "rejected"),
              "resources": read["resources"]}
    for name, rows in loaded.items():
        loaded[name] = stage.materialize(rows, tables.table_path(target, name), reuse=False)
        log.info("%s: %d records do not fit the declared types", name, loaded[name].where("rejected is not null").count())
    return loaded["applications"].drop("rejected")


def input_consistency_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six checks that applications, resource lines and scoring template fit together, each with the
    number of ids checked and failed. The failing ids are written with their check.

    All ids meet in one aggregation, where the many lines of one application are counted before the
    shuffle.
    """
    sources = {"train": "train_applications", "test": "test_applications", "lines": "resources", "template": "sample_submission"}
    ids = reduce(DataFrame.unionByName, [tables.read_table(spark, base_dir, table).select("id", F.lit(name).alias("source"))
                                         for name, table in sources.items()])
    held = ids.groupBy("id").agg(*[F.count_if(F.col("source") == name).alias(name) for name in sources])
    train, test, lines, template = (F.col(name) > 0 for name in sources)
    checks = {"application_without_resources": (train | test, ~lines),
              "resources_without_application": (lines, ~(train | test)),
              "template_without_application": (template, ~test),
              "application_without_template": (test, ~template),
              "in_both_splits": (train, test),
              "repeated_application": (train, F.col("train") > 1)}
    failed = F.array_compact(F.array(*[F.when(applies & fails, F.lit(name)) for name, (applies, fails) in checks.items()]))
    held.select("id", F.explode(failed).alias("check")).write.parquet(out_dir or os.path.join(work_dir(spark, "input_consistency"), "failed"))
    totals = held.agg(*[F.struct(F.lit(name).alias("check"), F.count_if(applies).alias("n_checked"), F.count_if(applies & fails).alias("n_failed"))
                        .alias(name) for name, (applies, fails) in checks.items()])
    return totals.select(F.inline(F.array(*checks)))


def resource_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return ru.resource_rollup(tables.resources(spark, base_dir))


def resource_rollup_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return ru.resource_rollup_wide(tables.resources(spark, base_dir))


def resource_rollup_stage(spark: SparkSession, base_dir: str, stage_root: str | None = None) -> DataFrame:
    """The resource rollup stored as a stage named by the input's fingerprint and reused when a
    complete copy exists."""
    res = tables.resources(spark, base_dir)
    root = stage_root or os.path.join(checkpoint_root(spark), "fundscope", "stages")
    path = os.path.join(root, "resource_rollup-" + stage.input_fingerprint(spark, [res], "resource_rollup"))
    return stage.materialize(ru.resource_rollup(res), path, reuse=True)


def applications_with_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = tables.distinct_applications(spark, base_dir, columns=["school_state", "project_grade_category"])
    roll = ru.resource_rollup(tables.resources(spark, base_dir))
    return ru.attach_rollup(apps, roll, ["price_count", "price_sum", "price_mean", "quantity_sum", "mean_price"]).select(
        "id", "split", "school_state", "project_grade_category", "project_is_approved",
        "price_count", "price_sum", "price_mean", "quantity_sum", "mean_price")


def price_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    wide = ru.resource_rollup_wide(tables.resources(spark, base_dir))
    return wide.groupBy("price_category").agg(F.count(F.lit(1)).alias("n_applications"))

# ---------------------------------------------------------------- approval rates


def _rate_with_benchmark(spark, base_dir, key):
    return rates.with_benchmark(rates.approval_rates(labelled(spark, base_dir, [key]), key))


def approval_rate_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rate_with_benchmark(spark, base_dir, "school_state")


def approval_rate_by_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rate_with_benchmark(spark, base_dir, "project_grade_category")


def approval_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rate_with_benchmark(spark, base_dir, "project_subject_categories")


def approval_rate_by_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rate_with_benchmark(spark, base_dir, "project_subject_subcategories")


def approval_rate_by_teacher(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.approval_rates(labelled(spark, base_dir, ["teacher_id"]), "teacher_id")


def teacher_rate_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.rate_distribution(approval_rate_by_teacher(spark, base_dir))


def top_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    key = "project_subject_subcategories"
    return rates.ranked_groups(rates.approval_rates(labelled(spark, base_dir, [key]), key), key, 100, 20, True)


def bottom_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    key = "project_subject_subcategories"
    return rates.ranked_groups(rates.approval_rates(labelled(spark, base_dir, [key]), key), key, 100, 20, False)


def top_teachers(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.top_counts_with_ties(labelled(spark, base_dir, ["teacher_id"]), "teacher_id", 10)


def distinct_teachers(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.exact_distinct(tables.train_applications(spark, base_dir), "teacher_id", "n_teachers")


def approx_distinct_teachers(spark: SparkSession, base_dir: str) -> DataFrame:
    both = tables.train_applications(spark, base_dir).select("teacher_id").unionByName(
        tables.test_applications(spark, base_dir).select("teacher_id"))
    return rates.approx_distinct(both, "teacher_id", "approx_teachers")


def prior_approvals_per_teacher(spark: SparkSession, base_dir: str) -> DataFrame:
    return prior_approvals(labelled(spark, base_dir, ["teacher_id", "project_submitted_datetime"]))



LOGGED_ROLLUP_COLUMNS = ["price_sum", "price_min", "price_max", "price_mean", "mean_price",
                         "quantity_sum", "quantity_min", "quantity_max", "quantity_mean"]


def history_log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application of both tables: how many earlier applications of its teacher were approved, and
    log(1+x) of this number, the posted projects and the resource rollup (null where x <= -1)."""
    posted = "teacher_number_of_previously_posted_projects"
    apps = tables.distinct_applications(spark, base_dir, columns=["teacher_id", "project_submitted_datetime", posted])
    history = prior_approvals(apps, keep=("split", posted))
    rows = ru.attach_rollup(history, ru.resource_rollup(tables.resources(spark, base_dir)), LOGGED_ROLLUP_COLUMNS)
    return rows.select("id", "split", "prior_approved", F.log1p(posted).alias("log_previous_projects"),
                       F.log1p("prior_approved").alias("log_prior_approved"),
                       *[F.log1p(c).alias(f"log_{c}") for c in LOGGED_ROLLUP_COLUMNS])

# ---------------------------------------------------------------- distributions and profiles


def approx_price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.approx_percentiles(tables.resources(spark, base_dir))


def resource_percentile_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.percentile_flags(tables.resources(spark, base_dir))


def resource_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.equal_width_histogram(dist.resource_series(tables.resources(spark, base_dir)), 100)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [dist.profile(tables.read_table(spark, base_dir, name), name)
             for name in ("train_applications", "test_applications", "resources")]
    return reduce(lambda a, b: a.unionByName(b), parts)


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    res = dist.five_number_summary(tables.resources(spark, base_dir), "resources", ["quantity", "price"])
    apps = dist.five_number_summary(tables.train_applications(spark, base_dir), "train_applications",
                                    ["teacher_number_of_previously_posted_projects", "project_is_approved"])
    return res.unionByName(apps)

# ---------------------------------------------------------------- row features


def text_counts() -> list[Column]:
    """Length and word count of each text of an application and of its joined essay."""
    essay = tx.join_essays("project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4")
    named = [("title", F.col("project_title")), ("essay_1", F.col("project_essay_1")),
             ("essay_2", F.col("project_essay_2")), ("essay_3", F.col("project_essay_3")),
             ("essay_4", F.col("project_essay_4")), ("summary", F.col("project_resource_summary")),
             ("project_essay", essay)]
    return [c for name, text in named for c in (tx.char_length(text).alias(f"{name}_len"), tx.blank_word_count(text).alias(f"{name}_wc"))]


def text_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    # Copies of an application give equal counts, so the counts are made distinct and not the texts.
    train = tables.distinct_on_id(tables.train_applications(spark, base_dir).select("id", *text_counts()))
    return train.union(tables.test_applications(spark, base_dir).select("id", *text_counts()))


def datetime_features(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = tables.distinct_applications(spark, base_dir, columns=["project_submitted_datetime"])
    ts = "project_submitted_datetime"
    return apps.select("id", *dt.calendar_fields(ts), dt.epoch_nanos(ts).alias("epoch_ns"))


def _with_days_since_first(apps: DataFrame) -> DataFrame:
    ts = "project_submitted_datetime"
    first = apps.agg(F.min(ts)).scalar()
    return apps.withColumn("days", dt.whole_days_between(first, F.col(ts)))


def days_since_first(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = tables.distinct_applications(spark, base_dir, columns=["project_submitted_datetime"])
    return _with_days_since_first(apps).select("id", "days")


def essay_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = tables.distinct_applications(spark, base_dir, columns=[
        "project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4"])
    t1, t2 = tx.merged_essays("project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4")
    return apps.select("id", t1.alias("text_1"), t2.alias("text_2"))


def pattern_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tf.pattern_counts(five_texts(spark, base_dir), FIVE_TEXTS)


def word_and_upper_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tf.word_and_upper_counts(five_texts(spark, base_dir), FIVE_TEXTS)


def common_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tf.common_word_counts(five_texts(spark, base_dir), FIVE_TEXTS)


def cleaning_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, text_column, text)`` of the joined essay, title and summary ('nan' when missing)."""
    apps = tables.distinct_applications(spark, base_dir, columns=[
        "project_title", "project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4",
        "project_resource_summary"], texts=True)
    essay = tx.join_essays("project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4")
    return tf.long_texts(apps, {"project_essay": essay, "title": tx.nan_if_null("project_title"),
                                "resource_summary": tx.nan_if_null("project_resource_summary")})


def token_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    return tf.clean_tokens(cleaning_docs(spark, base_dir), tables.read_table(spark, base_dir, "stop_words"),
                           tables.read_table(spark, base_dir, "lemma_lexicon"))


def stemmed_text(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = five_texts(spark, base_dir)
    return tf.stemmed_texts(tf.long_texts(texts, {c: F.col(c) for c in FIVE_TEXTS}))


# Vocabulary sizes of the binary n-gram bags per stemmed text.
NGRAM_SIZES = {"text_1": 3000, "text_2": 8000, "resource_summary": 2000, "resource_description": 3000, "title": 1000}
# Vocabulary sizes of the TF-IDF blocks.
TFIDF_SIZES = {"title": 400, "project_essay": 4000, "resource_summary": 400}


def ngram_bag(spark: SparkSession, base_dir: str) -> DataFrame:
    return tf.ngram_bag(stemmed_text(spark, base_dir), NGRAM_SIZES)


def tfidf_docs(spark: SparkSession, base_dir: str, key: Column | None = None) -> DataFrame:
    """``(id, text_column, text)`` of the title, joined essay and summary, with ``key`` as ``id`` if given."""
    apps = tables.distinct_applications(spark, base_dir, columns=[
        "project_title", "project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4",
        "project_resource_summary"], texts=True)
    essay = tx.join_essays("project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4")
    apps = apps if key is None else apps.withColumn("id", key)
    return tf.long_texts(apps, {"title": F.col("project_title"), "project_essay": essay,
                                "resource_summary": F.col("project_resource_summary")})


def tfidf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return tf.tfidf(tfidf_docs(spark, base_dir), TFIDF_SIZES)

# ---------------------------------------------------------------- encoders

LABEL_COLUMNS = ["teacher_id", "teacher_prefix", "school_state", "project_grade_category",
                 "project_subject_categories", "project_subject_subcategories"]


def _label_long(spark, base_dir, columns):
    apps = tables.distinct_applications(spark, base_dir, columns=columns)
    return enc.unpivot(apps, {c: tx.nan_if_null(c) for c in columns})


def label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return enc.label_codes(_label_long(spark, base_dir, LABEL_COLUMNS)).select("id", "column_name", "code")


def one_hot_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["school_state", "project_grade_category", "teacher_prefix"]
    return enc.label_codes(_label_long(spark, base_dir, cols)).select(
        "id", "column_name", "value", F.col("code").alias("feature_index"))


MULTI_HOT_COLUMNS = ["teacher_prefix", "school_state", "project_grade_category",
                     "project_subject_categories", "project_subject_subcategories"]


def multi_hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = tables.distinct_applications(spark, base_dir, columns=MULTI_HOT_COLUMNS)
    return enc.multi_hot(apps, {c: tx.category_tokens(c) for c in MULTI_HOT_COLUMNS})


def gender_unknown(prefix: str = "teacher_prefix"):
    """1 when the prefix is not one of Ms., Mrs., Mr. (a missing prefix included), else 0."""
    return (~F.coalesce(F.col(prefix).isin("Ms.", "Mrs.", "Mr."), F.lit(False))).cast("int")


def share_columns(apps: DataFrame) -> DataFrame:
    """Long form of the 14 columns whose value shares are attached to applications."""
    ts = "project_submitted_datetime"
    cols = {
        "school_state": F.col("school_state"), "teacher_id": F.col("teacher_id"),
        "teacher_prefix": F.col("teacher_prefix"), "gender_unknown": gender_unknown(),
        "project_grade_category": F.col("project_grade_category"),
        "project_subject_categories": F.col("project_subject_categories"),
        "project_subject_subcategories": F.col("project_subject_subcategories"),
        "teacher_number_of_previously_posted_projects": F.col("teacher_number_of_previously_posted_projects"),
        "year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "weekday": F.weekday(ts),
        "hour": F.hour(ts), "days": F.col("days"),
    }
    return enc.unpivot(_with_days_since_first(apps), cols)


def frequency_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = tables.distinct_applications(spark, base_dir, columns=[
        "school_state", "teacher_id", "teacher_prefix", "project_grade_category", "project_subject_categories",
        "project_subject_subcategories", "teacher_number_of_previously_posted_projects", "project_submitted_datetime"])
    return enc.frequency_shares(share_columns(apps))


def mapper_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date fields, essay 1-2 text statistics and three label codes in one row per application."""
    cols = ["project_submitted_datetime", "project_essay_1", "project_essay_2",
            "school_state", "project_grade_category", "teacher_prefix"]
    apps = tables.distinct_applications(spark, base_dir, columns=cols)
    codes = enc.label_codes(enc.unpivot(apps, {c: tx.nan_if_null(c) for c in
                                               ["school_state", "project_grade_category", "teacher_prefix"]}))
    wide_codes = codes.groupBy("id").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("code"))).alias(a) for c, a in
          [("school_state", "school_state_code"), ("project_grade_category", "grade_code"),
           ("teacher_prefix", "prefix_code")]])
    ts = "project_submitted_datetime"
    base = apps.select(
        "id", *[c for c in dt.calendar_fields(ts)],
        tx.char_length("project_essay_1").alias("essay_1_len"), tx.blank_word_count("project_essay_1").alias("essay_1_wc"),
        tx.char_length("project_essay_2").alias("essay_2_len"), tx.blank_word_count("project_essay_2").alias("essay_2_wc"))
    return base.join(wide_codes, "id", "left")

# ---------------------------------------------------------------- statistics and folds


def _wide_long(spark, base_dir):
    wide = ru.resource_rollup_wide(tables.resources(spark, base_dir))
    return enc_numeric_long(wide, ru.WIDE_NUMERIC_COLUMNS)


def enc_numeric_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form ``(id, column_name, value double)`` of numeric columns."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select("id", F.explode(arr).alias("_kv")).select("id", "_kv.column_name", "_kv.value")


def minmax_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.minmax_scale(_wide_long(spark, base_dir))


def standard_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.standard_scale(_wide_long(spark, base_dir))


def chi2_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    # The label travels in the documents' key, so that no weight is shuffled to meet it.
    weights = tf.tfidf(tfidf_docs(spark, base_dir, F.struct("split", F.col("project_is_approved").alias("label"), "id")), TFIDF_SIZES)
    lab = labelled(spark, base_dir, []).select("id", F.col("project_is_approved").alias("label"))
    feats = weights.where("id.split = 'train'").select(
        "id.id", "id.label", F.concat_ws(":", "text_column", "term").alias("feature"), F.col("weight").alias("value"))
    return st.chi2_scores(feats, lab, 1000)


def feature_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = labelled(spark, base_dir, ["teacher_number_of_previously_posted_projects"])
    roll = ru.resource_rollup(tables.resources(spark, base_dir)).select("id", "price_sum", "quantity_sum", "mean_price")
    rows = lab.join(roll, "id", "left")
    scores = enc_numeric_long(rows.withColumnRenamed("project_is_approved", "label"),
                              ["teacher_number_of_previously_posted_projects", "price_sum", "quantity_sum", "mean_price"])
    scores = scores.join(lab.select("id", F.col("project_is_approved").alias("label")), "id")
    return st.rank_auc(scores.select(F.col("column_name").alias("feature"), F.col("value").alias("score"), "label"))


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return deal_folds(labelled(spark, base_dir, []), 10)


def random_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashed_folds(labelled(spark, base_dir, []), 5, seed=0)

# ---------------------------------------------------------------- report


def split_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the applications to score differ from the labelled ones: a distance from 0 to 1 for every categorical
    column and every number known of an application, and for categories the share of applications to score whose value
    no labelled one holds."""
    ts, posted = "project_submitted_datetime", "teacher_number_of_previously_posted_projects"
    apps = tables.application_rows(tables.train_applications(spark, base_dir), tables.test_applications(spark, base_dir))
    # Texts become numbers before repeated applications are removed, so no text is shuffled.
    apps = tables.distinct_on_id(apps.select("id", (F.col("split") == "train").alias("in_train"), *LABEL_COLUMNS, posted,
                                             *text_counts(), *dt.calendar_fields(ts), dt.epoch_nanos(ts).alias("epoch_ns")))
    lines = ru.resource_rollup(tables.resources(spark, base_dir)).drop("description_ttl")
    numbers = [c for c in apps.columns + lines.columns if c not in ("id", "in_train", *LABEL_COLUMNS)]
    categories = category_drift(enc.unpivot(apps, {c: tx.nan_if_null(c) for c in LABEL_COLUMNS}, ["in_train"]))
    long = apps.join(lines, "id", "left").select("in_train", F.explode(F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numbers])).alias("v"))
    found = categories.unionByName(number_drift(long.select("in_train", "v.*")), allowMissingColumns=True)
    # Columns without any value have a row as well.
    kinds = spark.createDataFrame([(c, "category") for c in LABEL_COLUMNS] + [(c, "number") for c in numbers], "column_name string, kind string")
    return kinds.join(found, "column_name", "left").select(
        "column_name", "kind", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_test", F.lit(0)).alias("n_test"), "distance", "unseen_share")


def exploratory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole exploratory report as one long table ``(section, key, n, value, flag)``:
    percentile marks and flagged line counts, six histograms, teacher counts, approval rates by
    five keys with benchmarks, and top and bottom sub-categories."""
    def part(df, section, key=None, n=None, value=None, flag=None):
        return df.select(F.lit(section).alias("section"),
                         (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
                         (F.col(n).cast("long") if n else F.lit(None).cast("long")).alias("n"),
                         (F.col(value).cast("double") if value else F.lit(None).cast("double")).alias("value"),
                         (F.col(flag).cast("boolean") if flag else F.lit(None).cast("boolean")).alias("flag"))

    flags = resource_percentile_flags(spark, base_dir)
    marks = flags.groupBy().agg(
        F.first("price_90_perc").alias("price"), F.first("quant_90_perc").alias("quantity"),
        F.first("ttl_cost_90_perc").alias("ttl_cost"),
        F.sum(F.col("abv_price_90_perc").cast("long")).alias("n_price"),
        F.sum(F.col("abv_quant_90_perc").cast("long")).alias("n_quantity"),
        F.sum(F.col("abv_ttl_cost_90_perc").cast("long")).alias("n_ttl_cost"))
    parts = [part(marks, f"percentile_90:{c}", n=f"n_{c}", value=c) for c in ("price", "quantity", "ttl_cost")]
    hist = resource_histograms(spark, base_dir).select(
        F.concat(F.lit("histogram:"), "series").alias("section"), F.col("bin").cast("string").alias("key"),
        F.col("count").alias("n"), F.col("bin_low").alias("value"), F.lit(None).cast("boolean").alias("flag"))
    parts.append(hist)
    parts.append(part(distinct_teachers(spark, base_dir), "distinct_teachers", n="n_teachers"))
    parts.append(part(top_teachers(spark, base_dir), "top_teachers", key="teacher_id", n="count"))
    parts.append(part(approval_rate_by_teacher(spark, base_dir).groupBy("num").agg(F.count(F.lit(1)).alias("teachers")),
                      "teachers_by_application_count", key="num", n="teachers"))
    parts.append(part(teacher_rate_distribution(spark, base_dir), "teacher_rate_distribution", n="count", value="prop_approved"))
    for key, job in (("school_state", approval_rate_by_state), ("project_grade_category", approval_rate_by_grade),
                     ("project_subject_categories", approval_rate_by_category),
                     ("project_subject_subcategories", approval_rate_by_subcategory)):
        parts.append(part(job(spark, base_dir), f"rate:{key}", key=key, n="num", value="prop_approved", flag="above"))
    parts.append(part(top_subcategories(spark, base_dir), "top_subcategories", key="project_subject_subcategories",
                      n="num", value="prop_approved"))
    parts.append(part(bottom_subcategories(spark, base_dir), "bottom_subcategories", key="project_subject_subcategories",
                      n="num", value="prop_approved"))
    return reduce(lambda a, b: a.unionByName(b), parts)
