"""Training, evaluating and scoring the tips forecaster.

The feature frame and the training table are written to the session's shared
checkpoint folder before the iterative passes, so the passes read a short,
materialized lineage instead of re-running the feature plan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shiftcast.model import network as nw
from shiftcast.model import store
from shiftcast.model.train import TrainResult, fit, history_frame, predict_frame
from shiftcast.operators import encode, features, impute, metrics, scaling, split, weather
from shiftcast.session import materialize, scratch_path, side_by_side
from shiftcast.sources import writers
from shiftcast.sources.panel import read_panel_export
from shiftcast.sources.weather_files import read_weather_files

SCORING_START = date(2025, 3, 1)
DEFAULT_EPOCHS = 200


def imputed_panel(panel: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Enrich and impute (rates fitted on these rows) a panel slice, written once for all that reads it."""
    attached = weather.attach_weather(panel, weather_df)
    enriched = materialize(weather.weather_flags(weather.fill_weather_panel_scope(attached)), "enriched-panel")
    return materialize(impute.impute_sales_tips(enriched), "enriched-imputed-panel")


def model_rows(frame: DataFrame, scaler_vals, dictionaries: DataFrame) -> DataFrame:
    """Scaled features, id codes, base and label per frame row (split kept when present)."""
    locs = dictionaries.filter(F.col("kind") == "location").select(F.col("id").alias("location_id"),
                                                                   F.col("code").alias("loc_code"))
    cities = dictionaries.filter(F.col("kind") == "city").select(F.col("id").alias("city_id"),
                                                                 F.col("code").alias("city_code"))
    rows = (encode.encode_ids(frame, locs.withColumnRenamed("location_id", "id").withColumnRenamed("loc_code", "code"),
                              "location_id", "loc_code")
            .transform(lambda d: encode.encode_ids(d, cities.withColumnRenamed("city_id", "id")
                                                   .withColumnRenamed("city_code", "code"), "city_id", "city_code")))
    extra = ["split"] if "split" in frame.columns else []
    return rows.select("location_id", "city_id", "date", *extra, "daily_tips",
                       scaling.scaled_feature_array(scaler_vals).alias("features"),
                       F.coalesce(F.col("loc_code"), F.lit(-1)).cast("long").alias("loc_code"),
                       F.coalesce(F.col("city_code"), F.lit(-1)).cast("long").alias("city_code"),
                       F.coalesce(F.col("ma_7_fallback"), F.lit(0.0)).alias("base"),
                       F.col("daily_tips").alias("y"))


@dataclass
class Trained:
    imputed: DataFrame
    frame: DataFrame
    rows: DataFrame
    scaler: DataFrame
    dictionaries: DataFrame
    result: TrainResult
    target_mode: str
    hyper: nw.Hyper


def train(spark: SparkSession, panel: DataFrame, weather_df: DataFrame, epochs: int = DEFAULT_EPOCHS,
          seed: int = 42, target_mode: str = "tips", hyper: nw.Hyper | None = None) -> Trained:
    """Fit the forecaster on a panel: random per-location split, scaler on train rows, codes on all rows."""
    imputed = imputed_panel(panel, weather_df)
    frame = materialize(features.feature_frame(imputed), "feature-frame")
    splits = split.split_random(frame, seed=seed)
    scaler = scaling.fit_scaler(splits.filter(F.col("split") == "train"))
    scaler_vals = scaling.scaler_values(scaler)
    dictionaries = encode.fit_id_codes(frame, "location_id", "location") \
        .unionByName(encode.fit_id_codes(frame, "city_id", "city"))
    dictionaries = materialize(dictionaries, "id-codes")
    rows = model_rows(splits, scaler_vals, dictionaries)
    rows = materialize(rows, "training-rows")
    hyper = hyper or nw.Hyper()
    result = fit(rows.filter(F.col("split").isin("train", "val")), epochs=epochs, seed=seed, hp=hyper)
    return Trained(imputed, frame, rows, scaler, dictionaries, result, target_mode, hyper)


def _predictions(trained: Trained) -> DataFrame:
    """Forecasts of the held-out rows, written once for all that is computed from them."""
    held_out = trained.rows.filter(F.col("split").isin("val", "test"))
    return materialize(predict_frame(held_out, trained.result.state, trained.result.embeddings,
                                     ["location_id", "city_id", "date", "split", "daily_tips", "base"]), "predictions")


def train_tip_forecaster(spark: SparkSession, tables_dir: str, epochs: int = DEFAULT_EPOCHS,
                         out_dir: str | None = None) -> DataFrame:
    """Train on the landed panel and weather; daily metrics of the kept model on val and test."""
    trained = train(spark, read_panel_export(spark, tables_dir), read_weather_files(spark, tables_dir), epochs)
    preds = _predictions(trained)
    out = metrics.daily_metrics(preds, pred="pred_tips")
    if out_dir:
        write_training_outputs(spark, trained, preds, out_dir)
    return out


def select_best_epoch(spark: SparkSession, tables_dir: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Train and loss per pass, with the kept (lowest validation loss) pass flagged."""
    trained = train(spark, read_panel_export(spark, tables_dir), read_weather_files(spark, tables_dir), epochs)
    return history_frame(spark, trained.result)


def id_dictionaries(panel: DataFrame, fit_before: date = SCORING_START) -> DataFrame:
    """Location and city code dictionaries fitted on rows dated before ``fit_before``.

    Ids met only on later rows are numbered after the fitted ones, so a model
    trained on the fitted period can still be applied to them.
    """
    return (encode.fit_id_codes(panel, "location_id", "location", fit_before)
            .unionByName(encode.fit_id_codes(panel, "city_id", "city", fit_before)))


def encode_id_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kind, id, code, seen for every location and city id of the landed panel."""
    return id_dictionaries(read_panel_export(spark, tables_dir))


def save(spark: SparkSession, trained: Trained, path: str) -> None:
    store.save_model(spark, path, trained.result.state, trained.result.embeddings, trained.scaler, trained.dictionaries,
                     features.FEATURE_COLUMNS, trained.target_mode, trained.result.best_pass, trained.hyper,
                     history_frame(spark, trained.result))


def score(spark: SparkSession, panel: DataFrame, weather_df: DataFrame, model_path: str) -> DataFrame:
    """Score a panel with a saved model alone: history starts from these rows (cold start)."""
    saved = store.load_model(spark, model_path)
    frame = features.feature_frame(imputed_panel(panel, weather_df))
    rows = model_rows(frame, saved.scaler, saved.dictionaries)
    preds = predict_frame(rows, saved.state, saved.embeddings, ["location_id", "city_id", "date", "daily_tips", "base"])
    return preds


def score_tip_forecast(spark: SparkSession, tables_dir: str, epochs: int = DEFAULT_EPOCHS,
                       start: date = SCORING_START, model_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Train on rows before ``start``, save, reload, and score the rows from ``start`` on."""
    panel = read_panel_export(spark, tables_dir)
    weather_df = read_weather_files(spark, tables_dir)
    trained = train(spark, panel.filter(F.col("date") < F.lit(start)), weather_df, epochs)
    path = model_dir or scratch_path(spark, "forecaster")
    save(spark, trained, path)
    preds = score(spark, panel.filter(F.col("date") >= F.lit(start)), weather_df, path)
    if out_dir:
        preds = write_forecasts(preds, out_dir)
    return preds.select("location_id", "city_id", "date", "daily_tips", "pred_tips")


def write_forecasts(preds: DataFrame, out_dir: str) -> DataFrame:
    """Write the daily forecasts and their weekly sums; returns the written daily ones."""
    daily_dir = os.path.join(out_dir, "daily_forecast")
    preds.write.mode("errorifexists").parquet(daily_dir)
    preds = preds.sparkSession.read.parquet(daily_dir)
    metrics.weekly_rollup(preds, pred="pred_tips", by=()).write.mode("errorifexists") \
        .parquet(os.path.join(out_dir, "weekly_forecast"))
    return preds


def train_then_forecast(spark: SparkSession, panel: DataFrame, weather_df: DataFrame, out_dir: str, start: date = SCORING_START,
                        epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Train on the rows before ``start`` and write all that training keeps; forecast the rows from then on with the saved model."""
    trained = train(spark, panel.filter(F.col("date") < F.lit(start)), weather_df, epochs)
    model = os.path.join(out_dir, "model")
    save(spark, trained, model)
    later = panel.filter(F.col("date") >= F.lit(start))
    _, forecasts = side_by_side(spark, [lambda: write_diagnostics(spark, trained, _predictions(trained), out_dir),
                                        lambda: write_forecasts(score(spark, later, weather_df, model), out_dir)])
    return forecasts


def saved_weeks(spark: SparkSession, run_dir: str) -> DataFrame:
    """The weekly forecasts that a scoring run saved; fails when they are absent or lack their values."""
    try:
        weekly = spark.read.parquet(os.path.join(run_dir, "weekly_forecast"))
    except AnalysisException as exc:
        raise FileNotFoundError(f"no weekly forecast in {run_dir}") from exc
    absent = {"true_weekly", "pred_weekly"} - set(weekly.columns)
    if absent:
        raise ValueError(f"the weekly forecast in {run_dir} lacks {', '.join(sorted(absent))}")
    return weekly


def saved_forecast_report(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per location, the weekly and daily error of a scoring run's saved forecasts, beside the base forecast's daily error."""
    daily = spark.read.parquet(os.path.join(run_dir, "daily_forecast")).groupBy("location_id").agg(
        F.count("*").alias("n_days"), metrics.asymmetric_mae("pred_tips", "daily_tips").alias("amae_daily"),
        metrics.asymmetric_mae("base", "daily_tips").alias("base_amae_daily"))
    return metrics.location_performance(saved_weeks(spark, run_dir)).join(daily, "location_id")


def write_training_outputs(spark: SparkSession, trained: Trained, preds: DataFrame, out_dir: str) -> None:
    """Model, metrics, predictions, loss history and diagnostics of a training run."""
    save(spark, trained, os.path.join(out_dir, "model"))
    write_diagnostics(spark, trained, preds, out_dir)


def write_diagnostics(spark: SparkSession, trained: Trained, preds: DataFrame, out_dir: str) -> None:
    """What a training run keeps beside its model."""
    weekly = metrics.weekly_rollup(preds, pred="pred_tips")
    writers.write_metrics(metrics.daily_metrics(preds, pred="pred_tips"), metrics.weekly_metrics(weekly),
                          os.path.join(out_dir, "metrics"))
    preds.write.mode("errorifexists").partitionBy("split").parquet(os.path.join(out_dir, "daily_predictions"))
    weekly.write.mode("errorifexists").partitionBy("split").parquet(os.path.join(out_dir, "weekly_predictions"))
    history_frame(spark, trained.result).write.mode("errorifexists").parquet(os.path.join(out_dir, "loss_history"))
    trained.imputed.write.mode("errorifexists").parquet(os.path.join(out_dir, "imputed_panel"))
    features.feature_profile(trained.frame).write.mode("errorifexists").parquet(os.path.join(out_dir, "feature_profile"))
