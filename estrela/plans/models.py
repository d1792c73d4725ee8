"""Learning jobs on the warehouse data: hotspots, fatality risk and monthly forecasts.

All training runs on Spark: k-means and logistic regression from Spark
ML over distributed feature vectors; per-state forecasts fit one small
least-squares model per state in ``applyInPandas`` (each group is one
state's monthly series, a few hundred numbers at most).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from estrela.functions import hour_of_day, lenient_int, locale_decimal, strict_date, trimmed_upper
from estrela.operators.dedup import first_per_key
from estrela.plans.feeds import current_occurrences, latest_details, read_details, read_occurrences, with_accident_id

# Bounding box of the country, used to keep misparsed coordinates out of the clusters.
LAT_RANGE = (-34.0, 6.0)
LON_RANGE = (-74.0, -33.0)


def _degrees(name: str) -> F.Column:
    """A coordinate written with a decimal comma or, where it has none, with a decimal point."""
    text = F.col(name)
    return F.when(text.contains(","), locale_decimal(text)).otherwise(text.try_cast("decimal(18,8)"))


def accident_coordinates(details: DataFrame) -> DataFrame:
    """One (latitude, longitude) per accident from its latest publication, inside the country's box."""
    rows = latest_details(details).select(
        "id_acidente", _degrees("latitude").alias("lat"), _degrees("longitude").alias("lon")
    ).where(F.col("lat").between(*LAT_RANGE) & F.col("lon").between(*LON_RANGE))
    return first_per_key(rows, ["id_acidente"], [F.col("lat").asc(), F.col("lon").asc()]).select(
        "id_acidente", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")
    )


def hotspot_clusters(spark: SparkSession, source_dir: str, k: int = 25, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster accident coordinates with k-means; return each hotspot's centre and size.

    Returns (cluster, center_lat, center_lon, accidents, mean_distance_km,
    unlocated); ``unlocated``, the same in every row, counts the accidents
    that have no usable coordinates and so are in no cluster.
    """
    details = read_details(spark, source_dir)
    points = accident_coordinates(details)
    unlocated = with_accident_id(details).select("id_acidente").distinct().join(points, "id_acidente", "left_anti")
    vectors = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_lat double, center_lon double",
    )
    # Equirectangular distance in km: enough for ranking compactness.
    distance = F.sqrt(
        F.pow((F.col("lat") - F.col("center_lat")) * F.lit(111.0), 2)
        + F.pow((F.col("lon") - F.col("center_lon")) * F.lit(111.0) * F.cos(F.radians("center_lat")), 2)
    )
    return (
        assigned.join(F.broadcast(centres), "cluster")
        .groupBy("cluster", "center_lat", "center_lon")
        .agg(F.count(F.lit(1)).alias("accidents"), F.avg(distance).alias("mean_distance_km"))
        .withColumn("unlocated", unlocated.agg(F.count(F.lit(1))).scalar())
    )


# Categorical road, weather and time attributes of an accident.
CATEGORICAL = ["uf", "tipo_pista", "tracado_via", "uso_solo", "condicao_metereologica", "fase_dia", "weekday", "hour_band"]


def accident_features(occurrences: DataFrame, details: DataFrame) -> DataFrame:
    """One row per current accident: label ``fatal`` and road, weather, time and vehicle features."""
    cur = current_occurrences(occurrences).select(
        "id_acidente",
        trimmed_upper("uf").alias("uf"),
        "tipo_pista",
        "tracado_via",
        "uso_solo",
        "condicao_metereologica",
        "fase_dia",
        F.dayofweek(strict_date("data_inversa")).cast("string").alias("weekday"),
        (F.floor(hour_of_day("horario") / 3) * 3).cast("string").alias("hour_band"),
        (F.coalesce(lenient_int("mortos"), F.lit(0)) > 0).cast("double").alias("fatal"),
    )
    rows = latest_details(details)
    has_vehicle = F.col("id_veiculo").isNotNull() & (F.col("id_veiculo") != "NA")
    vehicles = rows.groupBy("id_acidente").agg(
        F.count_distinct(F.when(has_vehicle, F.col("id_veiculo"))).cast("double").alias("vehicles"),
        F.count_distinct(F.when(F.col("tipo_envolvido") == "Pedestre", F.col("pesid"))).cast("double").alias("pedestrians"),
        F.collect_set("tipo_veiculo").alias("vehicle_kinds"),
    )
    features = cur.join(vehicles, "id_acidente", "left")
    fills = {"vehicles": 0.0, "pedestrians": 0.0, **{c: "unknown" for c in CATEGORICAL}}
    return features.fillna(fills).withColumn("vehicle_kinds", F.coalesce("vehicle_kinds", F.array().cast("array<string>")))


def fatality_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            CountVectorizer(inputCol="vehicle_kinds", outputCol="vehicle_kinds_vec"),
            VectorAssembler(inputCols=[*encoded, "vehicle_kinds_vec", "vehicles", "pedestrians"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="fatal", maxIter=50, regParam=0.01),
        ]
    )


def held_out(seed: int, test_share: float) -> F.Column:
    """True for the accidents kept out of training, by a hash of (seed, id): stable on any layout."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id_acidente")), F.lit(1000)) < F.lit(int(test_share * 1000))


def fatality_risk_model(spark: SparkSession, source_dir: str, seed: int = 11, test_share: float = 0.2) -> DataFrame:
    """Fit a logistic model of P(fatal) on most accidents and score every accident.

    Returns (id_acidente, fatal, probability, held_out); held-out rows were
    not used in training, so their scores measure generalisation.
    """
    features = accident_features(read_occurrences(spark, source_dir), read_details(spark, source_dir)).withColumn(
        "held_out", held_out(seed, test_share)
    )
    model = fatality_pipeline().fit(features.where(~F.col("held_out")))
    scored = model.transform(features)
    return scored.select(
        "id_acidente", F.col("fatal").cast("int").alias("fatal"), vector_to_array("probability")[1].alias("probability"), "held_out"
    )


def held_out_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of the held-out scores."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="fatal", metricName="areaUnderROC")
    return evaluator.evaluate(scores.where("held_out").withColumn("fatal", F.col("fatal").cast("double")))


FORECAST_SCHEMA = StructType(
    [
        StructField("uf", StringType()),
        StructField("month", DateType()),
        StructField("forecast", DoubleType()),
        StructField("history_months", IntegerType()),
    ]
)


def _fit_state():
    """Executor function: least-squares trend plus month-of-year effects for one state's series.

    Effects are deviations from the state's mean; where the history is too
    short to tell them apart, the smallest that fit are taken.
    """

    def fit(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("month")
        months = pd.to_datetime(pdf["month"])
        t = ((months.dt.year - months.dt.year.min()) * 12 + months.dt.month).to_numpy(dtype=float)
        y = pdf["accidents"].to_numpy(dtype=float)
        nxt = months.max() + pd.DateOffset(months=1)
        t_next = t.max() + 1.0
        x = np.column_stack([t] + [(months.dt.month == m).to_numpy(dtype=float) for m in range(1, 13)])
        effects, *_ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)
        following = np.array([t_next] + [float(nxt.month == m) for m in range(1, 13)])
        value = float(y.mean() + (following - x.mean(axis=0)) @ effects)
        return pd.DataFrame(
            {"uf": [pdf["uf"].iloc[0]], "month": [nxt.date()], "forecast": [max(value, 0.0)], "history_months": [len(y)]}
        )

    return fit


def monthly_state_series(occurrences: DataFrame) -> DataFrame:
    """Accidents per state and month, gap-free from each state's first month to the feed's last."""
    cur = current_occurrences(occurrences).select(
        trimmed_upper("uf").alias("uf"), F.trunc(strict_date("data_inversa"), "month").alias("month")
    ).where(F.col("month").isNotNull() & F.col("uf").isNotNull())
    per = cur.groupBy("uf", "month").agg(F.count(F.lit(1)).alias("accidents"))
    span = per.groupBy(F.col("uf").alias("s_uf")).agg(F.min("month").alias("lo")).withColumn("hi", cur.agg(F.max("month")).scalar())
    months = span.select("s_uf", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("s_month"))
    return months.join(per, (F.col("s_uf") == per["uf"]) & (F.col("s_month") == per["month"]), "left").select(
        F.col("s_uf").alias("uf"), F.col("s_month").alias("month"), F.coalesce("accidents", F.lit(0)).alias("accidents")
    )


def forecast_next_month(series: DataFrame) -> DataFrame:
    """Next month's accidents per state from its monthly series (one small model per state)."""
    return series.groupBy("uf").applyInPandas(_fit_state(), FORECAST_SCHEMA)


def accident_count_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast next month's accidents per state from the monthly history of current occurrences."""
    return forecast_next_month(monthly_state_series(read_occurrences(spark, source_dir)))
