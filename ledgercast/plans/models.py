"""Named queries of the model stages: per-series models, feature table, tree ensemble.

All fit on the prepared history (rows before the cutoff).  The per-series
fits and the series table are checkpointed once, so later stages read the
saved rows instead of refitting.  These queries have no fixed result to
compare with; the tests check recovered parameters and internal
consistency instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.config import CANDIDATE_REGRESSORS, CUTOFF_DATE
from ledgercast.operators import ensemble as EN
from ledgercast.operators import features as FE
from ledgercast.operators import models as M
from ledgercast.operators import prepare as PR
from ledgercast.operators import series as S
from ledgercast.operators.registry import first_live_idx
from ledgercast.plans.ingest import SCOPE, ingest_period
from ledgercast.plans.prepare import enriched_history, fit_prepare_state
from ledgercast.session import checkpoint_root, cut_lineage, saved, stored


@dataclass
class SeriesFit:
    prepared: DataFrame
    powers: dict
    effects: DataFrame
    series: DataFrame
    models: DataFrame


def fit_series_stage(spark: SparkSession, enriched: DataFrame) -> SeriesFit:
    """Prepare enriched rows, build both series levels and fit every series model.

    ``enriched`` is a stored table: the power fit, the holiday effects and the
    series all read it, and none should recompute the joins.
    """
    prepared, powers, effects = fit_prepare_state(spark, enriched)
    series = cut_lineage(S.build_series(spark, prepared, ("sales", *CANDIDATE_REGRESSORS)))
    models = cut_lineage(M.fit_series_models(series))
    return SeriesFit(prepared, powers, effects, series, models)


def series_predictions(fitted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Family-level and store-level predictions keyed for joining to fact rows (raw keys)."""
    ok = fitted.where(F.col("fitted").isNotNull())
    fam = ok.where(F.col("level") == "family").select(
        F.col("series_key").alias("family"), "date", F.col("fitted").alias("ts_family")
    )
    st = ok.where(F.col("level") == "store").select(
        F.col("series_key").cast("long").alias("store_nbr"), "date", F.col("fitted").alias("ts_store")
    )
    return fam, st


def features_for(prepared: DataFrame, predictions: DataFrame) -> DataFrame:
    """The ensemble's feature rows. Either level's predictions are stored apart, so that a small table is broadcast."""
    fam, st = map(saved, series_predictions(predictions))
    return EN.feature_rows(FE.attach_predictions(prepared, fam, st))


def _history_fit(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> SeriesFit:
    return fit_series_stage(spark, saved(enriched_history(spark, data_dir, cutoff)))


def fit_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fitted seasonal moving-average regression per family and store series."""
    return _history_fit(spark, data_dir).models


def fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample one-step-ahead predictions of every series model over its dates."""
    fit = _history_fit(spark, data_dir)
    return M.fitted_values(fit.series, fit.models)


def series_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: the fitted model's one-step error on its history beside that of the value seven rows earlier."""
    fit = _history_fit(spark, data_dir)
    return S.accuracy(fit.series, M.fitted_values(fit.series, fit.models))


def forecast_series_fitted(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Forecast of every modelled series over the first live period, given the regressors observed in it."""
    fit = _history_fit(spark, data_dir, cutoff)
    rows = ingest_period(spark, data_dir, cutoff).where(24 * F.col("year") + F.col("period_num") - 1 == first_live_idx(cutoff))
    prepared, _ = PR.prepare_with(rows, fit.powers, fit.effects, scope=SCOPE)
    live = cut_lineage(S.build_series(spark, prepared, CANDIDATE_REGRESSORS))
    steps = S.forecast_steps(live, cutoff).join(live, [*S.SERIES_KEYS, "date"])
    return M.forecast_series(fit.models.where(F.col("status") == "ok"), steps)


def _feature_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel]:
    fit = _history_fit(spark, data_dir)
    rows = features_for(fit.prepared, cut_lineage(M.fitted_values(fit.series, fit.models)))
    vocab = EN.fit_features(rows)
    path = f"{checkpoint_root(spark)}/features-{uuid4().hex}"
    return stored(EN.feature_table(vocab, rows), path), vocab


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ensemble's feature table on the prepared history: keys, label, sparse features."""
    table, _ = _feature_table(spark, data_dir)
    return table.drop("inputs")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both boosted-tree regressors fitted on the feature table, with their training predictions."""
    table, _ = _feature_table(spark, data_dir)
    models = EN.fit_trees(table)
    names = [f"pred_seed{s}" for s in EN.TREE_SEEDS]
    return EN.predict_trees(models, table, names).select(
        "date", F.col("store_key").alias("store_nbr"), F.col("family_key").alias("family"), "label", *names
    )


def ensemble_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature counts in each of the two fitted tree models."""
    table, vocab = _feature_table(spark, data_dir)
    return EN.importances(EN.fit_trees(table), vocab)


def fit_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked ensemble fitted on the feature table: base, stacked predictions and weights."""
    table, _ = _feature_table(spark, data_dir)
    ens = EN.fit_stack(table)
    return ens.predict(table).select(
        "date",
        F.col("store_key").alias("store_nbr"),
        F.col("family_key").alias("family"),
        "label",
        "p1",
        "p2",
        "prediction",
        F.lit(ens.intercept).alias("intercept"),
        F.lit(ens.weights[0]).alias("weight_1"),
        F.lit(ens.weights[1]).alias("weight_2"),
    )
