"""Learned and matched views across sources: track-to-leg matching and two models.

* ``track_to_leg_matching`` links each tracked flight (positions) to the
  on-time record of the same carrier, flight number, route and date.
* ``cancellation_risk_model`` learns the chance that a flight is cancelled
  from its route, schedule and departure weather, and scores every flight.
* ``arrival_time_model`` predicts when a tracked flight arrives from its
  position snapshots and compares the prediction with the reported
  estimate (``eta``).

Training uses MLlib, whose fitting runs as distributed aggregations over the
partitions; rows go to the train or test side by a hash of their id, so the
split does not depend on partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import add_clock_minutes, clean_code, utc_date
from contrail.operators.ordering import keep_first
from contrail.plans import enrichment as en
from contrail.plans import flights as fl
from contrail.plans import positions as ps


def _with_numeric_features(df: DataFrame, cols) -> tuple[DataFrame, list]:
    """Zero-filled numeric features plus a missing-value indicator for each.

    Unlike mean or median imputation this needs no fitting pass and works
    when a measure is missing everywhere.
    """
    names = []
    for c in cols:
        df = df.withColumn(f"{c}_v", F.coalesce(F.col(c).cast("double"), F.lit(0.0))).withColumn(
            f"{c}_missing", F.col(c).isNull().cast("double"))
        names += [f"{c}_v", f"{c}_missing"]
    return df, names


def _split(id_col: str, test_share: int = 20) -> F.Column:
    """``test`` for about ``test_share`` percent of ids, chosen by hash."""
    return F.when(F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < test_share, F.lit("test")).otherwise(F.lit("train"))


# ------------------------------------------------------------- track matching

def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tracked flight with its flight designator, route and first sighting."""
    summary = ps.flight_track_summary(spark, tables_dir)
    designator = F.upper(F.regexp_replace("flight", r"\s", ""))
    return summary.select(
        "fr24_id", "flight", "orig_iata", "dest_iata", "first_seen", "last_seen",
        F.regexp_extract(designator, r"^([A-Z0-9]{2})[0-9]", 1).alias("carrier"),
        F.regexp_extract(designator, r"^[A-Z0-9]{2}([0-9]{1,4})[A-Z]?$", 1).try_cast("int").alias("flight_number"),
        utc_date("first_seen").alias("track_day"),
    )


def track_to_leg_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked flights matched to on-time legs by carrier, number, route and date.

    On-time dates are local departure dates while tracks are first seen in
    UTC, so a track may match a leg dated its UTC day or the day before;
    the same day wins, then the smallest ``leg_id``. Unmatched tracks are
    kept with null leg columns. Repeated deliveries of a leg count once.
    """
    t = tracks(spark, tables_dir)
    candidates = t.where(F.col("carrier") != "").select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("date_gap")).withColumn(
        "_day", F.date_sub("track_day", F.col("date_gap"))
    )
    legs = fl.with_flight_date(fl.dedupe_legs(fl.load_legs(spark, tables_dir))).select(
        "leg_id",
        clean_code("MKT_UNIQUE_CARRIER").alias("_carrier"),
        F.col("OP_CARRIER_FL_NUM").try_cast("double").try_cast("int").alias("_number"),
        clean_code("ORIGIN").alias("_origin"), clean_code("DEST").alias("_dest"),
        F.to_date("FL_DATE_TS").alias("_day"),
    ).where(F.col("_day").isNotNull() & F.col("_number").isNotNull())
    joined = candidates.join(
        legs,
        (F.col("carrier") == F.col("_carrier")) & (F.col("flight_number") == F.col("_number"))
        & (F.col("orig_iata") == F.col("_origin")) & (F.col("dest_iata") == F.col("_dest"))
        & (candidates["_day"] == legs["_day"]),
    ).select("fr24_id", "leg_id", "date_gap", legs["_day"].alias("flight_date"))
    counted = joined.withColumn("n_candidates", F.count(F.lit(1)).over(Window.partitionBy("fr24_id")))
    best = keep_first(counted, ["fr24_id"], ["date_gap", "leg_id"])
    return t.join(best, "fr24_id", "left").select(
        "fr24_id", "flight", "carrier", "flight_number", "orig_iata", "dest_iata", "track_day", "leg_id",
        "flight_date", "date_gap", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
    )


# ----------------------------------------------------------- cancellation risk

_RISK_NUMERIC = ("dep_hour", "month", "weekday", "DEP_tmpf", "DEP_sknt", "DEP_vsby", "DEP_gust", "DEP_relh")
_RISK_CATEGORIES = ("ORIGIN", "DEST", "DEP_skyc1", "wx")


def cancellation_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight: route, schedule and weather at the scheduled departure, and the label."""
    df = en.scheduled_departure_weather(spark, tables_dir, measures=("tmpf", "sknt", "vsby", "gust", "relh", "skyc1", "wxcodes"))
    df = add_clock_minutes(df, {"CRS_DEP_TIME": "_crs_dep_m"})
    return df.select(
        "leg_id", "ORIGIN", "DEST",
        F.floor(F.col("_crs_dep_m") / 60).cast("double").alias("dep_hour"),
        F.col("MONTH").cast("double").alias("month"),
        F.dayofweek("FL_DATE_TS").cast("double").alias("weekday"),
        *[F.col(c).cast("double").alias(c) for c in ("DEP_tmpf", "DEP_sknt", "DEP_vsby", "DEP_gust", "DEP_relh")],
        F.coalesce("DEP_skyc1", F.lit("none")).alias("DEP_skyc1"),
        F.when(F.col("DEP_wxcodes").isNull(), F.lit("none")).otherwise(F.split("DEP_wxcodes", " ")[0]).alias("wx"),
        F.col("CANCELLED").alias("label"),
        _split("leg_id").alias("split"),
    )


def cancellation_risk_model(spark: SparkSession, tables_dir: str, reg: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Every flight scored with its learned cancellation probability.

    Logistic regression on one-hot route and sky-cover categories and
    numeric schedule and weather features (zero-filled, with missing flags), fitted on the training
    side of flights with a known outcome. Columns: ``leg_id``,
    ``cancel_prob``, ``CANCELLED`` (the outcome, null if unknown), ``split``.
    """
    feats, numeric = _with_numeric_features(cancellation_features(spark, tables_dir), _RISK_NUMERIC)
    train = feats.where((F.col("split") == "train") & F.col("label").isin(0.0, 1.0))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    stages = []
    for c in _RISK_CATEGORIES:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in _RISK_CATEGORIES],
                                outputCols=[f"{c}_vec" for c in _RISK_CATEGORIES], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in _RISK_CATEGORIES], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter))
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    scored = model.transform(feats)
    return scored.select("leg_id", vector_to_array("probability")[1].alias("cancel_prob"),
                         F.col("label").alias("CANCELLED"), "split")


def cancellation_model_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on the test side."""
    test = scored.where((F.col("split") == "test") & F.col("CANCELLED").isin(0.0, 1.0))
    return BinaryClassificationEvaluator(rawPredictionCol="cancel_prob", labelCol="CANCELLED").evaluate(test)


# ---------------------------------------------------------------- arrival time

def arrival_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of tracks seen to end inside their collection run, with the observed arrival.

    A track ends when the flight stops being reported: it landed between
    its last snapshot time and the run's next one that shows any flight, so
    the midpoint is the observed arrival. Tracks still reported at the run's
    last snapshot are left out.
    """
    pos = ps.position_ingest(spark, tables_dir).where(F.col("fr24_id").isNotNull() & F.col("timestamp").isNotNull())
    ticks = pos.select("run_id", F.col("tick").alias("_track_last_tick")).distinct()
    ticks = ticks.withColumn("_next_tick", F.lead("_track_last_tick").over(Window.partitionBy("run_id").orderBy("_track_last_tick")))
    per_track = pos.groupBy("run_id", "fr24_id").agg(F.max("tick").alias("_track_last_tick"))
    ended = per_track.join(ticks.where(F.col("_next_tick").isNotNull()), ["run_id", "_track_last_tick"])
    firsts = pos.groupBy("run_id", "fr24_id").agg(F.min("timestamp").alias("track_first_seen"))
    ex = pos.join(ended.select("run_id", "fr24_id", "_track_last_tick", "_next_tick"), ["run_id", "fr24_id"]).join(
        firsts, ["run_id", "fr24_id"])
    arrival = F.timestamp_seconds((F.col("_track_last_tick") + F.col("_next_tick")) / 2)
    secs_left = F.unix_seconds(arrival) - F.unix_seconds("timestamp")
    return ex.select(
        "run_id", "fr24_id", "timestamp", "eta", "orig_iata", "dest_iata", "track_first_seen",
        F.col("alt").cast("double").alias("alt"), F.col("gspeed").cast("double").alias("gspeed"),
        F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"),
        arrival.alias("observed_arrival"), (secs_left / 60.0).alias("minutes_left"),
        _split("fr24_id").alias("split"),
    ).where(F.col("minutes_left") >= 0)


def _haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    r = F.lit(6371.0)
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0) * r * F.asin(F.sqrt(a))


def destination_points(examples: DataFrame) -> DataFrame:
    """Approximate airport coordinates: where training tracks to it were last seen."""
    last = keep_first(examples.where(F.col("split") == "train"), ["run_id", "fr24_id"], [F.col("timestamp").desc()])
    return last.groupBy("dest_iata").agg(F.avg("lat").alias("_dest_lat"), F.avg("lon").alias("_dest_lon"))


def route_durations(examples: DataFrame) -> DataFrame:
    """Mean minutes from first sighting to observed arrival per route, over training tracks."""
    per_track = examples.where(F.col("split") == "train").groupBy("run_id", "fr24_id", "orig_iata", "dest_iata").agg(
        ((F.unix_seconds(F.first("observed_arrival")) - F.unix_seconds(F.min("track_first_seen"))) / 60.0).alias("_m")
    )
    return per_track.groupBy("orig_iata", "dest_iata").agg(F.avg("_m").alias("_route_minutes"))


def arrival_time_model(spark: SparkSession, tables_dir: str, max_iter: int = 30) -> DataFrame:
    """Predicted arrival per snapshot next to the reported estimate and the observed arrival.

    A gradient-boosted regression learns minutes to arrival from the
    distance to the destination (whose coordinates are estimated from where
    training tracks end), that distance over the ground speed, the time
    flown so far against the route's usual duration, altitude and speed, on
    the training tracks; both the prediction and ``eta`` are then
    scored against the observed arrival.
    """
    examples = arrival_examples(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    ex = examples.join(destination_points(examples), "dest_iata", "left")
    dist = _haversine_km(F.col("lat"), F.col("lon"), F.col("_dest_lat"), F.col("_dest_lon"))
    ex = ex.withColumn("dist_km", dist).withColumn(
        "to_go_min", F.when(F.col("gspeed") > 50, F.col("dist_km") / (F.col("gspeed") * 1.852) * 60)
    )
    elapsed = (F.unix_seconds("timestamp") - F.unix_seconds("track_first_seen")) / 60.0
    ex = ex.withColumn("elapsed_min", elapsed).join(route_durations(ex), ["orig_iata", "dest_iata"], "left")
    ex = ex.withColumn("route_left_min", F.col("_route_minutes") - F.col("elapsed_min"))
    ex, numeric = _with_numeric_features(ex, ["alt", "gspeed", "dist_km", "to_go_min", "elapsed_min", "route_left_min"])
    stages = [
        VectorAssembler(inputCols=numeric, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="minutes_left", maxIter=max_iter, maxDepth=5, seed=7),
    ]
    model = Pipeline(stages=stages).fit(ex.where(F.col("split") == "train"))
    pred = model.transform(ex)
    predicted = F.timestamp_seconds(F.unix_seconds("timestamp") + F.round(F.col("prediction") * 60).cast("long"))
    out = pred.select(
        "fr24_id", "timestamp", "eta", "observed_arrival", predicted.alias("predicted_arrival"), "split",
        ((F.unix_seconds(predicted) - F.unix_seconds("observed_arrival")) / 60.0).alias("model_error_min"),
        ((F.unix_seconds("eta") - F.unix_seconds("observed_arrival")) / 60.0).alias("eta_error_min"),
    )
    examples.unpersist()
    return out


def arrival_model_errors(scored: DataFrame) -> dict:
    """Mean absolute error in minutes of the model and of ``eta`` on the test side."""
    test = scored.where(F.col("split") == "test")
    row = test.agg(F.avg(F.abs("model_error_min")).alias("model"), F.avg(F.abs("eta_error_min")).alias("eta"),
                   F.count(F.lit(1)).alias("n")).first()
    return {"model_mae": row.model, "eta_mae": row.eta, "n": row.n}

