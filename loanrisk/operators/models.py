"""PD and LGD models: fitting with MLlib, storing as tables, scoring.

Linear models (the WoE logistic scorecard and least-squares LGD) are kept
as coefficient tables and score as one column expression, so scoring needs
no shuffle, no Python, and gives a loan the same value alone or in any
batch.  Boosted challengers are MLlib GBT models saved with MLlib.  Only
coefficients, bins, medians and importances are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..functions import clip
from ..session import ensure_checkpoint_dir, path_exists
from .quantiles import exact_quantiles
from .scorecard import BinTable, sigmoid, woe_encode


def training_medians(train: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated median of each numeric column over ``train``."""
    num = [c for c in columns if not isinstance(train.schema[c].dataType, T.StringType)]
    if not num:
        return {}
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in num]))
        .alias("p")).select("p.*")
    q = exact_quantiles(long, "v", [0.5], ["column"], ["median"]).collect()
    got = {r["column"]: r["median"] for r in q}
    return {c: got.get(c) for c in num}


def _require_rows(train: DataFrame, model: str) -> DataFrame:
    """``train``, or an error that says what is missing."""
    if train.isEmpty():
        raise ValueError(f"there are no training loans to fit the {model} model on")
    return train


def fill_medians(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
                           for c, m in medians.items() if c in df.columns})


# ---------------------------------------------------------------------------
# PD scorecard
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Scorecard:
    """WoE logistic scorecard: bins, intercept and one weight per feature."""

    features: tuple[str, ...]
    bins: BinTable
    intercept: float
    coefficients: Mapping[str, float]

    def linear_predictor(self, df: DataFrame) -> Column:
        z = F.lit(self.intercept)
        for f in self.features:
            z = z + F.lit(self.coefficients[f]) * self.bins.encode(
                f, F.col(f), isinstance(df.schema[f].dataType, T.StringType))
        return z

    def score(self, df: DataFrame, out: str = "pd_12m") -> DataFrame:
        return df.withColumn(out, sigmoid(self.linear_predictor(df)))

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept)] + [(f"{f}_woe", self.coefficients[f])
                                                  for f in self.features]
        df = spark.createDataFrame(rows, "term string, coefficient double")
        from pyspark.sql import Window
        w = Window.orderBy(F.abs("coefficient").desc(), F.col("term"))
        ranked = df.filter(F.col("term") != "intercept").withColumn(
            "abs_rank", F.row_number().over(w).cast("int"))
        return df.filter(F.col("term") == "intercept").withColumn(
            "abs_rank", F.lit(None).cast("int")).unionByName(ranked)

    def save(self, spark: SparkSession, path: str) -> None:
        self.bins.to_frame(spark).coalesce(1).write.parquet(f"{path}/bins")
        self.terms(spark).coalesce(1).write.parquet(f"{path}/coefficients")
        spark.createDataFrame([(json.dumps(list(self.features)),)], "features string") \
            .coalesce(1).write.parquet(f"{path}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        feats = tuple(json.loads(spark.read.parquet(f"{path}/features").first()["features"]))
        coef = {r["term"]: r["coefficient"] for r in spark.read.parquet(f"{path}/coefficients")
                .collect()}
        bins = spark.read.parquet(f"{path}/bins").drop("kind").orderBy("feature", "bin_id").collect()
        return cls(feats, BinTable(tuple(tuple(r) for r in bins)), coef["intercept"],
                   {f: coef[f"{f}_woe"] for f in feats})


def fit_pd_logistic(train: DataFrame, bins: BinTable, features: Sequence[str],
                    target: str = "default_flag", c: float = 1.0,
                    balanced: bool = False) -> Scorecard:
    """L2 logistic regression on WoE-encoded features.

    Minimises mean log-loss + ½‖w‖²/(C·n) with an unpenalised intercept:
    MLlib's L2 penalty is regParam·½‖w‖², so regParam = 1/(C·n) with
    standardisation off.  ``balanced`` weighs each class by n / (2·n_class).
    """
    enc = woe_encode(_require_rows(train, "PD"), bins, features).select(
        *[f"{f}_woe" for f in features], F.col(target).cast("double").alias("_y"))
    n = enc.count()
    if balanced:
        pos = enc.agg(F.sum("_y")).first()[0] or 0.0
        enc = enc.withColumn("_w", F.when(F.col("_y") == 1, n / (2.0 * pos))
                             .otherwise(n / (2.0 * (n - pos))))
    vec = VectorAssembler(inputCols=[f"{f}_woe" for f in features], outputCol="_x").transform(enc)
    extra = {"weightCol": "_w"} if balanced else {}
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12, **extra)
    m = lr.fit(vec)
    coef = dict(zip(features, [float(v) for v in m.coefficients]))
    return Scorecard(tuple(features), bins, float(m.intercept), coef)


# ---------------------------------------------------------------------------
# Linear LGD
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class LinearLgd:
    """Least-squares LGD model with the training medians used to fill NULLs."""

    features: tuple[str, ...]
    intercept: float
    coefficients: Mapping[str, float]
    medians: Mapping[str, float | None] = field(default_factory=dict)

    def predictor(self, values: Mapping[str, Column] | None = None) -> Column:
        values = values or {}
        z = F.lit(self.intercept)
        for f in self.features:
            v = values.get(f, F.col(f))
            v = F.coalesce(v.cast("double"), F.lit(self.medians.get(f)).cast("double"))
            z = z + F.lit(self.coefficients[f]) * v
        return z

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept)] + [(f, self.coefficients[f])
                                                  for f in self.features]
        return spark.createDataFrame(rows, "term string, coefficient double")

    def effects(self, spark: SparkSession, steps: Mapping[str, float] = C.LGD_STEPS) -> DataFrame:
        """Features by absolute weight (1 is the largest), and what raising one by its step
        adds to the unclipped prediction."""
        order = sorted(self.features, key=lambda f: (-abs(self.coefficients[f]), f))
        rows = [(f, self.coefficients[f], i, steps.get(f), self.coefficients[f] * steps[f] if f in steps else None)
                for i, f in enumerate(order, 1)]
        return spark.createDataFrame(rows, "feature string, coefficient double, abs_rank int, step double, effect double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.terms(spark).coalesce(1).write.parquet(f"{path}/coefficients")
        spark.createDataFrame([(k, v) for k, v in self.medians.items()],
                              "feature string, median double").coalesce(1) \
            .write.parquet(f"{path}/medians")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearLgd:
        coef = [(r["term"], r["coefficient"]) for r in
                spark.read.parquet(f"{path}/coefficients").collect()]
        med = {r["feature"]: r["median"] for r in spark.read.parquet(f"{path}/medians").collect()}
        feats = tuple(t for t, _ in coef if t != "intercept")
        d = dict(coef)
        return cls(feats, d["intercept"], {f: d[f] for f in feats}, med)


def fit_lgd_linear(train: DataFrame, features: Sequence[str] = C.LGD_FEATURES,
                   target: str = "lgd") -> LinearLgd:
    """Ordinary least squares with an intercept and no penalty (normal equations)."""
    med = training_medians(_require_rows(train, "LGD"), features)
    x = fill_medians(train.select(*features, target), med)
    vec = VectorAssembler(inputCols=list(features), outputCol="_x").transform(x)
    lr = LinearRegression(featuresCol="_x", labelCol=target, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    m = lr.fit(vec)
    return LinearLgd(tuple(features), float(m.intercept),
                     dict(zip(features, [float(v) for v in m.coefficients])), med)


# ---------------------------------------------------------------------------
# Boosted challengers
# ---------------------------------------------------------------------------

@dataclass
class Boosted:
    """MLlib gradient-boosted trees on raw features (NULLs filled with
    training medians, text codes indexed alphabetically)."""

    kind: str                     # 'pd' or 'lgd'
    features: tuple[str, ...]
    medians: Mapping[str, float | None]
    model: PipelineModel

    def score(self, df: DataFrame, out: str) -> DataFrame:
        # the model reads filled copies under the fields' names; the fields come back as they were
        own = {f"_own_{c}": F.col(c) for c in self.medians if c in df.columns}
        x = fill_medians(df.withColumns(own), self.medians)
        pred = self.model.transform(x)
        if self.kind == "pd":
            value = vector_to_array(F.col("probability"))[1]
        else:
            value = F.col("prediction")
        added = [c for c in pred.columns if c not in x.columns]
        scored = pred.withColumn(out, value).drop(*[c for c in added if c != out])
        return scored.withColumns({c.removeprefix("_own_"): F.col(c) for c in own}).drop(*own)

    def importances(self, spark: SparkSession, top: int = 20) -> DataFrame:
        gbt = self.model.stages[-1]
        imp = [float(v) for v in gbt.featureImportances.toArray()]
        total = sum(imp) or 1.0
        names = list(self.features)
        rows = sorted(((n, v / total) for n, v in zip(names, imp)), key=lambda r: (-r[1], r[0]))
        rows = [(n, v, i + 1) for i, (n, v) in enumerate(rows[:top])]
        return spark.createDataFrame(rows, "feature string, importance double, rank int")

    def save(self, path: str) -> None:
        """Stores the trees, and beside them the kind, features and training medians."""
        self.model.save(f"{path}/model")
        told = json.dumps({"kind": self.kind, "features": self.features, "medians": dict(self.medians)})
        SparkSession.active().createDataFrame([(told,)], "inputs string").coalesce(1).write.parquet(f"{path}/inputs")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Boosted:
        told = json.loads(spark.read.parquet(f"{path}/inputs").first()["inputs"])
        return cls(told["kind"], tuple(told["features"]), told["medians"], PipelineModel.load(f"{path}/model"))


def _boost_pipeline(df: DataFrame, features: Sequence[str], estimator) -> Pipeline:
    text = [f for f in features if isinstance(df.schema[f].dataType, T.StringType)]
    stages = [StringIndexer(inputCol=f, outputCol=f"_idx_{f}", stringOrderType="alphabetAsc",
                            handleInvalid="keep") for f in text]
    cols = [f"_idx_{f}" if f in text else f for f in features]
    stages.append(VectorAssembler(inputCols=cols, outputCol="_x", handleInvalid="keep"))
    stages.append(estimator)
    return Pipeline(stages=stages)


def fit_pd_boosted(train: DataFrame, features: Sequence[str], target: str = "default_flag",
                   p: C.BoostParams = C.PD_BOOST) -> Boosted:
    """Boosted-tree PD challenger; each default weighs non-defaults / defaults."""
    med = training_medians(_require_rows(train, "PD"), features)
    x = fill_medians(train.select(*features, F.col(target).cast("double").alias("_y")), med)
    counts = x.agg(F.sum("_y").alias("e"), F.count(F.lit(1)).alias("n")).first()
    e, n = float(counts["e"] or 0.0), float(counts["n"])
    weight = (n - e) / e if e > 0 else 1.0
    x = x.withColumn("_w", F.when(F.col("_y") == 1, F.lit(weight)).otherwise(F.lit(1.0)))
    gbt = GBTClassifier(featuresCol="_x", labelCol="_y", weightCol="_w", maxIter=p.trees,
                        maxDepth=p.depth, stepSize=p.learning_rate, seed=p.seed,
                        maxBins=p.max_bins)
    ensure_checkpoint_dir(train.sparkSession)  # cuts the trees' growing lineage
    model = _boost_pipeline(x, features, gbt).fit(x)
    return Boosted("pd", tuple(features), med, model)


def fit_lgd_boosted(train: DataFrame, features: Sequence[str] = C.LGD_FEATURES,
                    target: str = "lgd", p: C.BoostParams = C.LGD_BOOST) -> Boosted:
    """Squared-error boosted-tree LGD challenger."""
    med = training_medians(_require_rows(train, "LGD"), features)
    x = fill_medians(train.select(*features, F.col(target).cast("double").alias("_y")), med)
    gbt = GBTRegressor(featuresCol="_x", labelCol="_y", maxIter=p.trees, maxDepth=p.depth,
                       stepSize=p.learning_rate, seed=p.seed, maxBins=p.max_bins,
                       lossType="squared")
    ensure_checkpoint_dir(train.sparkSession)  # cuts the trees' growing lineage
    model = _boost_pipeline(x, features, gbt).fit(x)
    return Boosted("lgd", tuple(features), med, model)


# ---------------------------------------------------------------------------
# Scoring helpers
# ---------------------------------------------------------------------------

def lgd_scoring_inputs(loans: DataFrame, fill=None) -> DataFrame:
    """Non-defaulted loans take the fixed age at default and modification
    flag; defaulted loans keep their own values."""
    fill = C.LGD_SCORING_FILL if fill is None else fill
    not_default = F.col("default_flag") != 1
    return loans.withColumns({c: F.when(not_default, F.lit(v)).otherwise(F.col(c).cast("double"))
                              for c, v in fill.items()})


def score_pd_model(loans: DataFrame, model, out: str = "pd_12m") -> DataFrame:
    return model.score(loans, out)


def score_lgd_model(loans: DataFrame, model, out: str = "lgd_predicted",
                    clip_range=C.LGD_CLIP_SCORE) -> DataFrame:
    """Predicted LGD beside the loan's own fields, which stay as they were."""
    own = {f"_loan_{c}": F.col(c) for c in C.LGD_SCORING_FILL}
    x = lgd_scoring_inputs(loans.withColumns(own))
    x = x.withColumn("_lgd", model.predictor()) if isinstance(model, LinearLgd) else model.score(x, "_lgd")
    return (x.withColumn(out, clip("_lgd", *clip_range)).drop("_lgd")
            .withColumns({c.removeprefix("_loan_"): F.col(c) for c in own}).drop(*own))


def load_model(spark: SparkSession, path: str) -> Scorecard | LinearLgd | Boosted:
    """The model stored at ``path``, whichever kind it is."""
    if path_exists(spark, f"{path}/model"):
        return Boosted.load(spark, path)
    return (Scorecard if path_exists(spark, f"{path}/bins") else LinearLgd).load(spark, path)
