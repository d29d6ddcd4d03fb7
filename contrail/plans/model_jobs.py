"""Training-data, model and request-scoring jobs over a folder of flight tables.

The production delay model is trained on Train-period rows only and saved under
the shared folder (``models/delay-<input id>``, found by later sessions) with every feature stage, so the
scoring jobs reload exactly what training produced.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.features import flight_key
from contrail.operators import connections, monitoring, one_hot, recent_history
from contrail.operators import models as md
from contrail.operators import scoring as sc
from contrail.operators import star
from contrail.operators import training as tr
from contrail.operators.joins import attach, materialize
from contrail.sources.tables import lasting_dir, new_output_dir, path_exists, read_flights, read_table, table_version

C = F.col
RETRAIN_END = "2024-12-31"


def _flights(spark, base_dir):
    return read_flights(spark, base_dir)


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "delay_requests")


# ------------------------------------------------------------ training data
def history_scores(spark, base_dir):
    """Train-period reliability scores of airlines, routes, origins and destinations."""
    return tr.history_scores(_flights(spark, base_dir))


def history_features(spark, base_dir):
    """Train-period counts, route attributes and monthly delay rates as a long table."""
    return tr.history_features(tr.standardized_codes(_flights(spark, base_dir)))


def split_balance(spark, base_dir):
    """Label counts per time split."""
    return tr.split_balance(_flights(spark, base_dir))


def category_index(spark, base_dir):
    """Frequency-ordered codes of carrier, airports and route, fitted on Train rows."""
    return tr.category_index(_flights(spark, base_dir))


def ordinal_encode_categories(spark, base_dir):
    """Alphabetical codes of carriers and airports for the boosted model."""
    return tr.ordinal_codes(_flights(spark, base_dir))


def class_weights(spark, base_dir):
    """Balanced class weights over Train rows."""
    return tr.class_weights(_flights(spark, base_dir))


def sample_flights(spark, base_dir):
    """Reproducible 10% Bernoulli sample of flight rows."""
    return tr.sample_rows(_flights(spark, base_dir), 0.1, 42)


def stratified_split(spark, base_dir):
    """Class-preserving 75/25 split of Train rows."""
    return tr.stratified_split(_flights(spark, base_dir))


def recent_delay_features(spark, base_dir):
    """Labelled flights with the delay rates of the 30 days before."""
    return recent_history.recent_delay_features(_flights(spark, base_dir))


def ml_dataset(spark, base_dir):
    """Labelled training table with Train-history scores and the dataset split."""
    flights = _flights(spark, base_dir)
    return tr.ml_dataset(flights, star.gold_base(flights))


def impute_history_scores(spark, base_dir):
    """ml_dataset with missing origin, destination and route scores set to their Train means."""
    data = ml_dataset(spark, base_dir)
    cols = ["OriginAirportReliabilityScore", "DestAirportReliabilityScore", "RouteReliabilityScore"]
    imputer = Imputer(inputCols=cols, outputCols=cols, strategy="mean")
    return imputer.fit(data.where(C("DatasetSplit") == "Train")).transform(data)


def impute_median_features(spark, base_dir):
    """Model inputs with every missing numeric value set to its Train median."""
    frame = md.model_frame(_flights(spark, base_dir))
    cols = md.NUMERIC_FEATURES
    cast = frame.withColumns({c: C(c).cast("double") for c in cols})
    imputer = Imputer(inputCols=cols, outputCols=cols, strategy="median", relativeError=0.001)
    return imputer.fit(cast.where(C("DatasetSplit") == "Train")).transform(cast)


def feature_vectors(spark, base_dir):
    """Feature stages fitted on Train rows, applied to every split: key, split, label, vector."""
    frame = md.model_frame(_flights(spark, base_dir))
    stages = md.feature_stages()
    from pyspark.ml import Pipeline
    model = Pipeline(stages=stages).fit(frame.where(C("DatasetSplit") == "Train"))
    out = model.transform(md.with_label(frame))
    return out.select(*tr.ML_KEY, "DatasetSplit", "label", "features")


def one_hot_encode_categories(spark, base_dir):
    """One-hot places of the model's four categorical inputs for every labelled flight, fitted on Train rows."""
    flights, inputs = _flights(spark, base_dir), monitoring.model_categories()
    places = one_hot.fit(tr.train_rows(flights), inputs)
    return tr.labelled(flights).select(
        flight_key().alias("FlightKey"), "ArrDel15", F.lit(places.size).alias("vector_size"),
        one_hot.active_places(places, inputs).alias("active_places"))


# -------------------------------------------------------------- monitoring
def model_input_drift(spark, base_dir):
    """How far the model's inputs and label have moved since training, per later year."""
    return monitoring.input_drift(_flights(spark, base_dir))


def delay_alert_thresholds(spark, base_dir):
    """Caught delays and false alarms of the production model at each alert threshold."""
    return monitoring.alert_thresholds(score_flights(spark, base_dir))


# ------------------------------------------------------------------ models
def model_dir(spark: SparkSession, base_dir: str) -> str:
    """Where the model for the flights as they are now is saved, for later sessions too; other data means another folder."""
    return f"{lasting_dir(spark)}/models/delay-{table_version(_flights(spark, base_dir))}"


def fit_delay_model(spark: SparkSession, base_dir: str, frame: DataFrame | None = None) -> PipelineModel:
    """Train the production forest on Train rows and save it with its feature stages.

    FRAME is the flights' ``model_frame``, if the caller has it already.
    """
    frame = md.model_frame(_flights(spark, base_dir)) if frame is None else frame
    rows = materialize(frame.where(tr.in_train()))
    return _train_and_save(spark, rows, model_dir(spark, base_dir))


def _train_and_save(spark: SparkSession, rows: DataFrame, path: str) -> PipelineModel:
    model = md.train_pipeline(rows)
    model.write().overwrite().save(path)
    spark.range(1).write.mode("overwrite").parquet(f"{path}-complete")
    return PipelineModel.load(path)


def delay_model(spark: SparkSession, base_dir: str, frame: DataFrame | None = None) -> PipelineModel:
    """The saved production model for this input, trained on first use (on FRAME, see ``fit_delay_model``)."""
    path = model_dir(spark, base_dir)
    # The marker is written last: an interrupted save leaves a model without some of its stages.
    saved = path_exists(spark, f"{path}-complete/_SUCCESS")
    return PipelineModel.load(path) if saved else fit_delay_model(spark, base_dir, frame)


def _model_and_validation(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The production model and the stored inputs of the Validation year, from one pass over the history."""
    frame = md.model_frame(_flights(spark, base_dir))
    return delay_model(spark, base_dir, frame), materialize(frame.where(C("DatasetSplit") == "Validation"))


def train_delay_model(spark, base_dir):
    """Train, save and reload the production forest; quality on the Validation and Test years."""
    frame = materialize(md.model_frame(_flights(spark, base_dir)))
    model = _train_and_save(spark, frame.where(tr.in_train()), model_dir(spark, base_dir))
    parts = []
    for split in ["Validation", "Test"]:
        scored = md.score(model, frame.where(C("DatasetSplit") == split))
        parts.append(md.split_quality(scored, split))
    return parts[0].unionByName(parts[1])


def retrain_delay_model(spark, base_dir, train_end: str = RETRAIN_END):
    """The production forest against one trained on flights up to TRAIN_END, both on the flights of the test year.

    The new model is saved beside the current one, which stays as it is.
    """
    flights, current = _flights(spark, base_dir), delay_model(spark, base_dir)
    newer = materialize(md.model_frame(flights, train_end))
    retrained = _train_and_save(spark, newer.where(tr.in_train(train_end)), f"{model_dir(spark, base_dir)}-until-{train_end}")
    rows = []
    for name, model, frame, end in [("current", current, md.model_frame(flights), tr.TRAIN_END),
                                    ("retrained", retrained, newer, train_end)]:
        scored = materialize(md.score(model, frame.where(F.year("FlightDate") == tr.TEST_YEAR))
                             .select("label", "prediction", "rawPrediction"))
        delayed = C("label") == 1
        n, recall = scored.agg(F.count(F.lit(1)), F.try_divide(
            F.count_if(delayed & (C("prediction") == 1)), F.count_if(delayed))).first()
        rows.append((name, tr.train_rows(flights, end).count(), n, md.model_auc(scored), recall))
    old, new = rows[0][3], rows[1][3]
    newer_wins = old is not None and new is not None and new > old
    return spark.createDataFrame([(*rows[0], not newer_wins), (*rows[1], newer_wins)],
                                 "model string, train_rows long, scored_rows long, auc double, delayed_recall double, better boolean")


def feature_importance(spark, base_dir):
    """Impurity importance of each input of the production model."""
    return md.feature_importance(delay_model(spark, base_dir))


def score_flights(spark, base_dir):
    """Validation-year labelled flights scored by the production model."""
    scored = md.score(*_model_and_validation(spark, base_dir))
    return scored.select(*tr.ML_KEY, C("ArrDel15").cast("int").alias("label"), "prediction",
                         "prob_ontime", "prob_delayed")


def model_roundtrip(spark, base_dir):
    """Save the model with its stages to a fresh folder, reload it, and compare scores row by row."""
    model, frame = _model_and_validation(spark, base_dir)
    path = new_output_dir(spark, "model-roundtrip")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    first = md.score(model, frame)
    keep = frame.columns
    first = first.select(*keep, C("prediction").alias("p1"), C("prob_ontime").alias("a1"),
                         C("prob_delayed").alias("b1"))
    second = md.score(reloaded, first)
    differs = ((C("p1") != C("prediction")) | (C("a1") != C("prob_ontime")) | (C("b1") != C("prob_delayed")))
    return second.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(differs).alias("mismatches"))


def select_and_refit(spark, base_dir, threshold: float = 0.01):
    """Screen inputs on a 10% Train sample by importance, keep those above the threshold, refit."""
    frame = materialize(md.model_frame(_flights(spark, base_dir)))
    train = frame.where(C("DatasetSplit") == "Train")
    sample = tr.sample_rows(train, 0.1, 42)
    screen = md.train_pipeline(sample, classifier=md.forest("experiment"))
    names = md.feature_names()
    imp = screen.stages[-1].featureImportances.toArray().tolist()
    kept = [n for n, v in zip(names, imp) if v > threshold]
    numeric = [c for c in md.NUMERIC_FEATURES if c in kept]
    nominal = [c for c in md.NOMINAL_FEATURES if c in kept]
    codes = [c for c in md.CODE_FEATURES if c in kept]
    refit = md.train_pipeline(train, classifier=md.forest("experiment"),
                              stages=md.feature_stages(numeric, nominal, codes))
    scored = md.score(refit, frame.where(C("DatasetSplit") == "Validation"))
    auc = md.model_auc(materialize(scored.select("label", "rawPrediction")))
    rows = [(n, float(v), bool(v > threshold), auc) for n, v in zip(names, imp)]
    return spark.createDataFrame(rows, "feature string, screening_importance double, kept boolean, refit_auc double")


def shapley_attribution(spark, base_dir, samples: int = 3):
    """Sampled Shapley contributions of each input to every Validation flight's delay probability."""
    frame = md.model_frame(_flights(spark, base_dir))
    model = delay_model(spark, base_dir)
    valid = frame.where(C("DatasetSplit") == "Validation")
    train = frame.where(C("DatasetSplit") == "Train")
    return md.shapley_attribution(model, valid, train, tr.ML_KEY, samples=samples)


def train_boosted_model(spark, base_dir):
    """Class-weighted boosted trees on alphabetical codes and median-filled inputs; test-side quality."""
    flights = _flights(spark, base_dir)
    train = tr.train_rows(flights)
    flagged = tr.stratified_test_flag(train, "ArrDel15")
    codes = tr.ordinal_codes(flights)
    rows = md.boosted_rows(tr.apply_ordinal_codes(flagged, codes))
    weights = tr.class_weights(flights).select("ArrDel15", "weight")
    rows = attach(rows, weights, "ArrDel15", "left")
    fit_rows, test_rows = rows.where(~C("is_test")), rows.where(C("is_test"))
    model = md.fit_boosted(fit_rows)
    scored = md.score(model, test_rows)
    return md.split_quality(scored, "test").drop("split", "weighted_precision", "weighted_recall")


# ------------------------------------------------ baseline route-rate scores
def route_rate_scores(flights: DataFrame) -> DataFrame:
    """Validation-year labelled flights scored by their route's Train-period delay share.

    p falls back to the overall Train share for routes without Train history;
    prediction = p >= 0.5.  Gives every evaluation job a deterministic score.
    """
    train = tr.train_rows(flights)
    rates = train.groupBy("Origin", "Dest").agg(F.avg(C("ArrDel15").cast("double")).alias("p_route"))
    overall = train.agg(F.avg(C("ArrDel15").cast("double"))).first()[0]
    valid = tr.labelled(flights).where(F.year("FlightDate") == tr.VALIDATION_YEAR)
    scored = attach(valid, rates, ["Origin", "Dest"], "left")
    p = F.coalesce(C("p_route"), F.lit(overall).cast("double"))
    return scored.withColumns({"p": p, "prediction": F.when(p >= 0.5, 1).otherwise(0),
                               "label": C("ArrDel15").cast("int")})


def confusion_matrix(spark, base_dir):
    """Counts by true and predicted label of route-rate scored validation flights."""
    return md.confusion_matrix(route_rate_scores(_flights(spark, base_dir)))


def weighted_metrics(spark, base_dir):
    """Accuracy, weighted precision, recall, F1 and exact ROC AUC of route-rate scores."""
    scored = route_rate_scores(_flights(spark, base_dir))
    auc = md.exact_auc(scored, "label", "p").first()[0]
    return md.weighted_metrics(scored).withColumn("auc", F.lit(auc).cast("double"))


def classification_report(spark, base_dir):
    """Per-class and averaged precision, recall, F1 and support of route-rate scores."""
    return md.class_report(route_rate_scores(_flights(spark, base_dir)))


def highest_risk_flights(spark, base_dir, k: int = 30):
    """The k route-rate scored validation flights with the highest delay probability."""
    scored = route_rate_scores(_flights(spark, base_dir))
    order = [C("p").desc()] + [C(c).asc_nulls_first() for c in tr.ML_KEY]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("risk_rank"),
                      *tr.ML_KEY, C("p").alias("delay_probability"), "prediction", "label")


# ----------------------------------------------------------------- requests
def validate_requests(spark, base_dir):
    """Reason a request cannot be scored (unknown airline, airports or route), else NULL."""
    return sc.validate_requests(_requests(spark, base_dir), _flights(spark, base_dir))


def request_time_features(spark, base_dir):
    """Calendar, period and arrival-hour features of each request."""
    return sc.request_time_features(_requests(spark, base_dir), _flights(spark, base_dir))


def request_route_info(spark, base_dir):
    """Distance, display text and distance category of each requested route."""
    return sc.request_route_info(_requests(spark, base_dir), _flights(spark, base_dir))


def risk_tiers(spark, base_dir):
    """Risk tiers from the route's historical delay share."""
    return sc.risk_tiers(_requests(spark, base_dir), _flights(spark, base_dir))


def recommend_route_airlines(spark, base_dir):
    """Up to three other carriers with the best on-time record on the requested route."""
    return sc.recommend_route_airlines(_requests(spark, base_dir), _flights(spark, base_dir))


def recommend_network_airlines(spark, base_dir):
    """Three network-wide punctual carriers for requests on routes without history."""
    return sc.recommend_network_airlines(_requests(spark, base_dir), _flights(spark, base_dir))


def recommend_connections(spark, base_dir):
    """Up to three connecting airports for each request whose route was never flown."""
    return connections.recommend_connections(_requests(spark, base_dir), _flights(spark, base_dir))


def request_features(spark, base_dir):
    """Model inputs assembled for each request."""
    return sc.request_features(_requests(spark, base_dir), _flights(spark, base_dir))


def scoring_lookups(spark, base_dir):
    """Scores, counts and delay rates per airline, airport and route, from the training period."""
    return tr.scoring_lookups(_flights(spark, base_dir))


def score_delay_requests(spark, base_dir):
    """Validate, predict and tier every request with the saved production model."""
    requests, flights = _requests(spark, base_dir), _flights(spark, base_dir)
    model = delay_model(spark, base_dir)
    checked = sc.with_validation(requests, flights).select("request_id", "reason", "departure_ts")
    status = (F.when(C("reason").isNotNull(), C("reason"))
              .when(C("departure_ts").isNull(), F.lit("missing departure")).otherwise(F.lit("ok")))
    checked = checked.select("request_id", status.alias("status"))
    feats = sc.request_features(requests, flights)
    ok = feats.join(checked.where(C("status") == "ok"), "request_id", "left_semi")
    scored = md.score(model, ok.withColumn("ArrDel15", F.lit(None).cast("int")))
    delay = F.round(C("prob_delayed") * 100, 2)
    tier, _ = sc.risk_tier(delay)
    preds = scored.select("request_id", delay.alias("delay_probability"),
                          F.round(100 - delay, 2).alias("ontime_probability"),
                          F.when(C("prediction") == 1, "Delayed").otherwise("On Time").alias("label"),
                          tier.alias("risk_tier"))
    preds = preds.withColumn("confidence", F.greatest("delay_probability", "ontime_probability"))
    out = checked.join(preds, "request_id", "left")
    return out.select("request_id", "status", "delay_probability", "ontime_probability", "confidence",
                      "label", "risk_tier")
