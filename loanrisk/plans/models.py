"""Modelling jobs: WoE binning and selection, PD scorecard and challenger,
LGD regression and challenger, scoring, validation against each other,
application scoring and the rescored stress path.

Every job starts from the loan table with origination-month macro values,
stored once in the checkpoint folder; models are fitted on the training
split only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..functions import clip, rating_grade
from ..operators import models as M
from ..operators import scorecard as S
from ..operators import validation as V
from ..operators.scoring import application_features, quick_ecl
from ..operators.stress import by_quarters, numbered_paths
from ..session import fresh_path, materialize
from ..sources.tables import read_table
from . import inputs
from .loans import (DEFAULT_LABELS_SQL, ORIGINATION_SNAPSHOT_SQL, RISK_BANDS_FLAGS_SQL,
                    VINTAGE_SPLIT_SQL, loan_macro_join_sql)


def _woe_bins_sql() -> str:
    text = {"fico_bucket", "ltv_bucket", "dti_bucket"}
    long = " UNION ALL ".join(
        (f"SELECT '{f}' AS feature, CAST(NULL AS DOUBLE) AS num, {f} AS cat, y FROM train "
         if f in text else
         f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat, "
         "y FROM train ") + f"WHERE {f} IS NOT NULL"
        for f in C.WOE_CANDIDATES)
    probs = ", ".join(str(i / 10) for i in range(11))
    return f"""
WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}),
bands AS ({RISK_BANDS_FLAGS_SQL}),
split AS ({VINTAGE_SPLIT_SQL}),
labels AS ({DEFAULT_LABELS_SQL}),
macro AS ({loan_macro_join_sql()}),
train AS (
    SELECT s.*, b.* EXCLUDE (loan_id), m.* EXCLUDE (loan_id), l.default_flag AS y
    FROM snapshot s JOIN bands b ON b.loan_id = s.loan_id JOIN split p ON p.loan_id = s.loan_id
    JOIN labels l ON l.loan_id = s.loan_id JOIN macro m ON m.loan_id = s.loan_id
    WHERE p.data_split = 'train'),
long AS ({long}),
counts AS (SELECT feature, num, cat, COUNT(*) AS total, SUM(y) AS events
           FROM long GROUP BY feature, num, cat),
kinds AS (SELECT feature, COUNT(*) <= 10 OR bool_or(cat IS NOT NULL) AS by_value
          FROM counts GROUP BY feature),
value_bins AS (
    SELECT c.feature,
           CAST(ROW_NUMBER() OVER (PARTITION BY c.feature ORDER BY c.num NULLS LAST, c.cat)
                AS INTEGER) AS bin_id,
           CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper,
           COALESCE(c.cat, CASE WHEN c.num = floor(c.num) THEN CAST(CAST(c.num AS BIGINT) AS VARCHAR)
                                ELSE CAST(c.num AS VARCHAR) END) AS category,
           c.total, c.events
    FROM counts c JOIN kinds k ON k.feature = c.feature WHERE k.by_value),
cont AS (SELECT l.feature, l.num, l.y FROM long l JOIN kinds k ON k.feature = l.feature
         WHERE NOT k.by_value),
edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(num, [{probs}]))) AS e
          FROM cont GROUP BY feature),
range_rows AS (
    SELECT c.feature, c.y, e.e,
           CAST(GREATEST(1, len(list_filter(e.e, lambda v: v < c.num))) AS INTEGER) AS bin_id
    FROM cont c JOIN edges e ON e.feature = c.feature),
range_bins AS (
    SELECT feature, bin_id, e[bin_id] AS lower, e[LEAST(bin_id + 1, len(e))] AS upper,
           CAST(NULL AS VARCHAR) AS category, COUNT(*) AS total, SUM(y) AS events
    FROM range_rows GROUP BY feature, bin_id, e),
bins AS (SELECT * FROM range_bins UNION ALL SELECT * FROM value_bins),
totals AS (
    SELECT *, total - events AS non_events,
           SUM(events) OVER (PARTITION BY feature) AS e_all,
           SUM(total - events) OVER (PARTITION BY feature) AS n_all,
           COUNT(*) OVER (PARTITION BY feature) AS k
    FROM bins),
smoothed AS (
    SELECT *, (events + 0.5) / (e_all + 0.5 * k) AS bad,
           (non_events + 0.5) / (n_all + 0.5 * k) AS good
    FROM totals WHERE e_all > 0 AND n_all > 0)
SELECT feature, bin_id, lower, upper, category, CAST(total AS BIGINT) AS total,
       CAST(events AS BIGINT) AS events, CAST(non_events AS BIGINT) AS non_events,
       events / total AS event_rate, events / e_all AS event_share,
       non_events / n_all AS nonevent_share, ln(good / bad) AS woe,
       (good - bad) * ln(good / bad) AS iv_term
FROM smoothed
"""


# Reference SQL (DuckDB, over the stored tables as views) stating what the
# binning and selection jobs return; the tests compare each job with it.
WOE_BINS_SQL = _woe_bins_sql()

_STRENGTH_SQL = ("CASE " + " ".join(f"WHEN iv < {b} THEN '{n}'" for b, n in C.IV_STRENGTH)
                 + f" ELSE '{C.IV_STRENGTH_TOP}' END")
INFORMATION_VALUE_SQL = f"""
WITH bins AS ({WOE_BINS_SQL}),
candidates AS (SELECT * FROM (VALUES {", ".join(f"('{f}')" for f in C.WOE_CANDIDATES)})
               AS t(feature)),
iv AS (
    SELECT c.feature, COALESCE(SUM(b.iv_term), 0.0) AS iv
    FROM candidates c LEFT JOIN bins b ON b.feature = c.feature GROUP BY c.feature)
SELECT feature, iv, {_STRENGTH_SQL} AS strength,
       CAST(CASE WHEN feature IN ({", ".join(f"'{f}'" for f in C.PD_SHORTLIST)})
                  AND iv > {C.MIN_IV} THEN 1 ELSE 0 END AS INTEGER) AS selected,
       CAST(ROW_NUMBER() OVER (ORDER BY iv DESC, feature) AS INTEGER) AS rank
FROM iv
"""


def model_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan table with macro values, stored in the checkpoint folder."""
    return materialize(inputs.loans(spark, data_dir, with_macro=True))


def _train(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("data_split") == "train")


# ---------------------------------------------------------------------------
# Scorecard
# ---------------------------------------------------------------------------

def bins_and_selection(loans: DataFrame):
    bins = materialize(S.woe_bins(_train(loans)))
    iv = S.information_value(bins)
    feats = S.selected_features(iv)
    return bins, iv, feats


def woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE bin table of every candidate feature on the training split."""
    return S.woe_bins(_train(inputs.loans(spark, data_dir, with_macro=True)))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV, strength label, selection flag and rank per candidate feature."""
    return S.information_value(woe_bins(spark, data_dir))


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan's selected features replaced by their training-bin WoE.  Features of the
    shortlist that were not selected are NULL, so the columns are the same for any data."""
    loans = model_loans(spark, data_dir)
    bins, _, feats = bins_and_selection(loans)
    table = S.BinTable.from_frame(bins, feats)
    return S.woe_encode(loans, table, feats).select("loan_id", *(
        F.col(f"{f}_woe") if f in feats else F.lit(None).cast("double").alias(f"{f}_woe") for f in C.PD_SHORTLIST))


def fit_scorecard(loans: DataFrame) -> M.Scorecard:
    bins, _, feats = bins_and_selection(loans)
    return M.fit_pd_logistic(_train(loans), S.BinTable.from_frame(bins, feats), feats)


def fit_pd_scorecard(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit the L2 logistic scorecard, store bins and coefficients as tables,
    and return the coefficient table."""
    model = fit_scorecard(model_loans(spark, data_dir))
    path = output or fresh_path(spark, "pd_scorecard")
    model.save(spark, path)
    return M.Scorecard.load(spark, path).terms(spark)


def fit_challenger(loans: DataFrame, features=None, p: C.BoostParams = C.PD_BOOST) -> M.Boosted:
    if features is None:
        _, _, features = bins_and_selection(loans)
    return M.fit_pd_boosted(_train(loans), features, p=p)


def fit_pd_challenger(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit the boosted PD challenger on the selected raw features; store it;
    return its top-20 importances."""
    model = fit_challenger(model_loans(spark, data_dir))
    model.save(output or fresh_path(spark, "pd_challenger"))
    return model.importances(spark)


def stored_pd_model(spark: SparkSession, loans: DataFrame, path: str | None = None):
    """The PD model stored at ``path`` (scorecard or challenger).  Without a path, a
    scorecard is fitted on ``loans`` and stored first."""
    if path is None:
        path = fresh_path(spark, "pd_scorecard")
        fit_scorecard(loans).save(spark, path)
    return M.load_model(spark, path)


def stored_lgd_model(spark: SparkSession, loans: DataFrame, path: str | None = None):
    """The LGD model stored at ``path``.  Without a path, a linear one is fitted on
    ``loans`` and stored first."""
    if path is None:
        path = fresh_path(spark, "lgd_linear")
        M.fit_lgd_linear(lgd_rows(loans)).save(spark, path)
    return M.load_model(spark, path)


def score_pd(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """PD of every loan by the model stored at ``model_path``, or by a new scorecard."""
    loans = model_loans(spark, data_dir)
    model = stored_pd_model(spark, loans, model_path)
    name = "scorecard" if isinstance(model, M.Scorecard) else "challenger"
    return M.score_pd_model(loans, model).select("loan_id", "pd_12m", F.lit(name).alias("model"))


# ---------------------------------------------------------------------------
# LGD
# ---------------------------------------------------------------------------

def lgd_rows(loans: DataFrame, split: str | None = "train") -> DataFrame:
    x = loans.filter((F.col("default_flag") == 1) & F.col("lgd").isNotNull())
    return x if split is None else x.filter(F.col("data_split") == split)


def fit_lgd_linear(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Least-squares LGD on defaulted training loans; stores coefficients and medians."""
    model = M.fit_lgd_linear(lgd_rows(model_loans(spark, data_dir)))
    path = output or fresh_path(spark, "lgd_linear")
    model.save(spark, path)
    return M.LinearLgd.load(spark, path).terms(spark)


def lgd_term_effects(spark: SparkSession, data_dir: str, model_path: str | None = None,
                     steps: Mapping[str, float] = C.LGD_STEPS) -> DataFrame:
    """Ranked weights of the linear LGD model stored at ``model_path``, or of a new one, with
    the effect of a readable step of each feature."""
    loans = model_loans(spark, data_dir) if model_path is None else None
    return stored_lgd_model(spark, loans, model_path).effects(spark, steps)


def fit_lgd_challenger(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Boosted squared-error LGD challenger; returns top-20 importances."""
    model = M.fit_lgd_boosted(lgd_rows(model_loans(spark, data_dir)))
    model.save(output or fresh_path(spark, "lgd_challenger"))
    return model.importances(spark)


def score_lgd(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """LGD of every loan, clipped to [0, 1], by the model stored at ``model_path``, or by
    a new linear one."""
    loans = model_loans(spark, data_dir)
    model = stored_lgd_model(spark, loans, model_path)
    name = "linear" if isinstance(model, M.LinearLgd) else "challenger"
    return M.score_lgd_model(loans, model).select("loan_id", "lgd_predicted", F.lit(name).alias("model"))


def feature_shock(rows: DataFrame, model: M.LinearLgd, grid=None,
                  clip_range=C.LGD_CLIP_FIT) -> DataFrame:
    """Mean predicted LGD with one feature set to each grid value, in one
    aggregation (one average per grid point); empty for features the
    model lacks."""
    spark = rows.sparkSession
    grid = C.LGD_SHOCK_GRID if grid is None else grid
    points = [(f, float(v)) for f, vals in grid.items() if f in model.features for v in vals]
    schema = "feature string, value double, mean_lgd double, change double"
    if not points:
        return spark.createDataFrame([], schema)
    aggs = [F.avg(clip(model.predictor({f: F.lit(v)}), *clip_range)).alias(f"_m{i}")
            for i, (f, v) in enumerate(points)]
    wide = rows.agg(*aggs)
    firsts = {}
    for i, (f, _) in enumerate(points):
        firsts.setdefault(f, i)
    out = wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(v).alias("value"),
                 F.col(f"_m{i}").alias("mean_lgd"),
                 (F.col(f"_m{i}") - F.col(f"_m{firsts[f]}")).alias("change"))
        for i, (f, v) in enumerate(points)])).alias("r")).select("r.*")
    return out


def lgd_feature_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response of mean predicted LGD to macro feature shocks (validation defaults)."""
    loans = model_loans(spark, data_dir)
    model = M.fit_lgd_linear(lgd_rows(loans))
    return feature_shock(lgd_rows(loans, "validation"), model)


# ---------------------------------------------------------------------------
# Comparison of primary and challenger models
# ---------------------------------------------------------------------------

def _long_metrics(df: DataFrame, family: str, metrics) -> DataFrame:
    return df.select("data_split", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics]))
        .alias("r")).select(F.lit(family).alias("family"), "data_split", "r.metric", "r.v")


def compare_scores(pd_scored: DataFrame, lgd_scored: DataFrame | None) -> DataFrame:
    """One row per (family, split, metric): primary, challenger and the gap."""
    parts = []
    for model_col, name in (("pd_primary", "primary"), ("pd_challenger", "challenger")):
        d = V.rank_statistics(pd_scored, model_col).select("data_split", "auc", "gini", "ks")
        psi = (V.population_stability(pd_scored, model_col).filter(F.col("bin") == 0)
               .select(F.col("current_split").alias("data_split"), F.col("psi_term").alias("psi")))
        d = d.join(psi, "data_split", "left")
        parts.append(_long_metrics(d, "pd", ("auc", "gini", "ks", "psi"))
                     .withColumn("role", F.lit(name)))
    if lgd_scored is not None:
        for model_col, name in (("lgd_primary", "primary"), ("lgd_challenger", "challenger")):
            r = V.regression_metrics(lgd_scored, "lgd", model_col)
            parts.append(_long_metrics(r, "lgd", ("r2", "rmse", "mae"))
                         .withColumn("role", F.lit(name)))
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    wide = allm.groupBy("family", "data_split", "metric").pivot(
        "role", ["primary", "challenger"]).agg(F.first("v"))
    # the population index compares later splits with the training split
    wide = wide.where((F.col("metric") != "psi") | (F.col("data_split") != "train"))
    return wide.withColumn("gap", F.col("challenger") - F.col("primary"))


def compare_models(spark: SparkSession, data_dir: str,
                   pd_boost: C.BoostParams = C.PD_BOOST,
                   lgd_boost: C.BoostParams = C.LGD_BOOST) -> DataFrame:
    """Scorecard against boosted PD, linear against boosted LGD, per split."""
    loans = model_loans(spark, data_dir)
    bins, _, feats = bins_and_selection(loans)
    card = M.fit_pd_logistic(_train(loans), S.BinTable.from_frame(bins, feats), feats)
    boost = M.fit_pd_boosted(_train(loans), feats, p=pd_boost)
    pd_scored = boost.score(card.score(loans, "pd_primary"), "pd_challenger")
    lgd_train = lgd_rows(loans)
    lin = M.fit_lgd_linear(lgd_train)
    gbt = M.fit_lgd_boosted(lgd_train, p=lgd_boost)
    rows = lgd_rows(loans, None)
    lgd_scored = gbt.score(rows.withColumn("lgd_primary", lin.predictor()), "lgd_challenger")
    return compare_scores(materialize(pd_scored), materialize(lgd_scored)).select(
        "family", "data_split", "metric", "primary", "challenger", "gap")


# ---------------------------------------------------------------------------
# Applications and rescored stress paths
# ---------------------------------------------------------------------------

def linear_models(spark: SparkSession, data_dir: str, pd_path: str | None, lgd_path: str | None):
    """The scorecard and linear LGD model stored at the paths; a model without a path
    is fitted and stored first."""
    loans = model_loans(spark, data_dir) if pd_path is None or lgd_path is None else None
    return stored_pd_model(spark, loans, pd_path), stored_lgd_model(spark, loans, lgd_path)


def score_applications_models(spark: SparkSession, data_dir: str, pd_path: str | None = None,
                              lgd_path: str | None = None) -> DataFrame:
    """Applications scored with a stored scorecard and linear LGD model."""
    card, lgd = linear_models(spark, data_dir, pd_path, lgd_path)
    apps = application_features(read_table(spark, data_dir, "loan_applications"))
    for f in set(card.features) | set(lgd.features):
        if f not in apps.columns:
            apps = apps.withColumn(f, F.lit(None).cast("double"))
    x = card.score(apps, "pd")
    x = x.withColumn("lgd", clip(lgd.predictor(), *C.LGD_CLIP_SCORE))
    return x.select("app_id", "pd", "lgd", rating_grade("pd").cast("int").alias("grade"),
                    quick_ecl("pd", "lgd").alias("quick_ecl"))


def rescored_path(loans: DataFrame, paths: DataFrame, card: M.Scorecard,
                  lgd: M.LinearLgd, balance: str = "original_upb") -> DataFrame:
    """Per scenario quarter: override macro features with the path's values
    (NULL keeps the loan's own), rebuild FICO × unemployment, rescore PD and
    LGD; mean PD, mean LGD and unweighted loss mean(PD·LGD) × Σ balance / 4.

    A scenario value is the same for every loan, so its WoE term and its
    linear LGD term are constants computed once per quarter; only
    FICO × unemployment mixes loan and scenario.  Scenario quarters become
    columns of wide aggregations over the loans, so no loan × scenario rows are
    emitted.
    """
    x = M.lgd_scoring_inputs(loans)
    macro_feats = set(C.SCENARIO_FEATURE_MAP.values())
    z_loan = F.lit(card.intercept)
    for f in card.features:
        if f not in macro_feats and f != "fico_x_unemployment":
            z_loan = z_loan + F.lit(card.coefficients[f]) * card.bins.encode(
                f, F.col(f), isinstance(x.schema[f].dataType, T.StringType))
    x = x.withColumns({"_z": z_loan, "_lgd0": lgd.predictor()})

    def rescored(rows: list) -> DataFrame:
        aggs = [F.sum(F.coalesce(F.col(balance), F.lit(0.0))).alias("_bal")]
        for k, r in enumerate(rows):
            values = {feat: float(r[src]) for src, feat in C.SCENARIO_FEATURE_MAP.items()
                      if r[src] is not None}
            z = F.col("_z")
            for f in card.features:
                if f in macro_feats:
                    if f in values:
                        z = z + F.lit(card.coefficients[f] * card.bins.woe_of(f, values[f]))
                    else:
                        z = z + F.lit(card.coefficients[f]) * card.bins.encode(f, F.col(f))
            if "fico_x_unemployment" in card.features:
                u = (F.lit(values["unemployment_rate"]) if "unemployment_rate" in values
                     else F.col("unemployment_rate"))
                z = z + F.lit(card.coefficients["fico_x_unemployment"]) * card.bins.encode(
                    "fico_x_unemployment", F.col("borrower_credit_score") * u)
            shift = F.lit(0.0)
            for f, v in values.items():
                if f in lgd.features:
                    own = F.coalesce(F.col(f).cast("double"), F.lit(lgd.medians.get(f)))
                    shift = shift + F.lit(lgd.coefficients[f]) * (F.lit(v) - own)
            pd_k = S.sigmoid(z)
            lgd_k = clip(F.col("_lgd0") + shift, *C.LGD_CLIP_SCORE)
            aggs += [F.avg(pd_k).alias(f"_p{k}"), F.avg(lgd_k).alias(f"_l{k}"),
                     F.avg(pd_k * lgd_k).alias(f"_e{k}")]
        wide = x.agg(*aggs)
        return wide.select("_bal", F.explode(F.array(*[
            F.struct(F.lit(r["scenario"]).alias("scenario"), F.lit(r["quarter"]).alias("quarter"),
                     F.lit(r["step"]).alias("step"), F.col(f"_p{k}").alias("mean_pd"),
                     F.col(f"_l{k}").alias("mean_lgd"),
                     (F.col(f"_e{k}") * F.col("_bal") / 4.0).alias("quarterly_loss"))
            for k, r in enumerate(rows)])).alias("r")).select("_bal", "r.*")

    long = by_quarters(numbered_paths(paths), rescored,
                       "_bal double, scenario string, quarter string, step int, mean_pd double, mean_lgd double, quarterly_loss double")
    w = (Window.partitionBy("scenario").orderBy("step")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    long = long.withColumn("cumulative_loss", F.sum("quarterly_loss").over(w))
    return long.select("scenario", "quarter", "mean_pd", "mean_lgd", "quarterly_loss",
                       "cumulative_loss",
                       F.try_divide(F.col("cumulative_loss"), F.col("_bal")).alias("loss_rate"))


def rescored_stress_path(spark: SparkSession, data_dir: str, pd_path: str | None = None,
                         lgd_path: str | None = None) -> DataFrame:
    """Stress path from rescoring every loan under each scenario quarter with a stored
    scorecard and linear LGD model."""
    loans = model_loans(spark, data_dir)
    card, lgd = stored_pd_model(spark, loans, pd_path), stored_lgd_model(spark, loans, lgd_path)
    return rescored_path(loans, read_table(spark, data_dir, "stress_scenarios"), card, lgd)


# ---------------------------------------------------------------------------
# Whole modelling jobs
# ---------------------------------------------------------------------------

def _stack_reports(spark: SparkSession, root: str, reports: dict) -> DataFrame:
    parts = []
    for name, (df, keys) in reports.items():
        path = f"{root}/{name}"
        df.coalesce(1).write.parquet(path)
        stored = spark.read.parquet(path)
        metrics = [c for c in stored.columns if c not in keys and
                   stored.schema[c].dataType.simpleString() in ("double", "bigint", "int")]
        item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
        long = stored.select(item.alias("item"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in metrics])).alias("m"))
        parts.append(long.select(F.lit(name).alias("report"), "item", "m.metric", "m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pd_model_run(spark: SparkSession, data_dir: str, output: str | None = None,
                 boost: C.BoostParams = C.PD_BOOST) -> DataFrame:
    """Whole PD job: bins, IV and selection, scorecard and challenger,
    validation on the three splits; models and reports are saved under
    ``output``.  Returns the reports stacked as (report, item, metric, value)."""
    root = output or fresh_path(spark, "pd_model_run")
    loans = model_loans(spark, data_dir)
    bins, iv, feats = bins_and_selection(loans)
    table = S.BinTable.from_frame(bins, feats)
    card = M.fit_pd_logistic(_train(loans), table, feats)
    card.save(spark, f"{root}/scorecard")
    boost_model = M.fit_pd_boosted(_train(loans), feats, p=boost)
    boost_model.save(f"{root}/challenger")
    scored = materialize(boost_model.score(card.score(loans, "pd_primary"), "pd_challenger"))
    reports = {
        "woe_bins": (bins, ["feature", "bin_id"]),
        "information_value": (iv, ["feature"]),
        "coefficients": (card.terms(spark), ["term"]),
        "challenger_importance": (boost_model.importances(spark), ["feature"]),
        "discrimination": (V.pd_discrimination(scored, "pd_primary"), ["data_split"]),
        "calibration": (V.calibration_table(scored, "pd_primary"), ["data_split", "bin"]),
        "stability": (V.population_stability(scored, "pd_primary"), ["current_split", "bin"]),
        "score_distribution": (V.score_distribution(scored, "pd_primary"), ["data_split"]),
        "comparison": (compare_scores(scored, None), ["family", "data_split", "metric"]),
    }
    return _stack_reports(spark, root, reports)


def lgd_model_run(spark: SparkSession, data_dir: str, output: str | None = None,
                  boost: C.BoostParams = C.LGD_BOOST) -> DataFrame:
    """Whole LGD job: defaulted training set, linear and boosted fits,
    validation per split, segment backtest and macro shocks, all saved."""
    root = output or fresh_path(spark, "lgd_model_run")
    loans = model_loans(spark, data_dir)
    train = lgd_rows(loans)
    lin = M.fit_lgd_linear(train)
    lin.save(spark, f"{root}/linear")
    gbt = M.fit_lgd_boosted(train, p=boost)
    gbt.save(f"{root}/boosted")
    rows = lgd_rows(loans, None)
    scored = materialize(gbt.score(rows.withColumn("lgd_primary", lin.predictor()),
                                   "lgd_challenger"))
    reports = {
        "coefficients": (lin.terms(spark), ["term"]),
        "boosted_importance": (gbt.importances(spark), ["feature"]),
        "linear_metrics": (V.regression_metrics(scored, "lgd", "lgd_primary"), ["data_split"]),
        "boosted_metrics": (V.regression_metrics(scored, "lgd", "lgd_challenger"),
                            ["data_split"]),
        "segment_backtest": (V.lgd_segment_backtest(scored, "lgd", "lgd_primary"),
                             ["dimension", "segment"]),
        "feature_shock": (feature_shock(lgd_rows(loans, "validation"), lin),
                          ["feature", "value"]),
    }
    return _stack_reports(spark, root, reports)
