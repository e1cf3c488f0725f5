"""Arrival-delay models beyond the fixed ones: a penalty chosen by cross-validation, and a forecast before departure."""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.plans.delay_models import LATE_THRESHOLD, feature_stages, logistic_stages, training_rows
from wayline.plans.flights import load_typed_flights
from wayline.session import materialise, work_dir

PENALTIES = (0.3, 0.1, 0.03, 0.01, 0.003, 0.001)
FOLDS = 3
# Rounds after which a fit counts as stuck; fits converge long before.
MOST_ROUNDS = 1000
# Each round of a fit is a short job that leaves most cores idle, so that many fits run side by side.
FITS_AT_ONCE = 12
# Rows for one task of a round; with fewer, starting the task would take longer than its work.
ROWS_PER_TASK = 500_000

# What is known of a flight when it is due to leave.
KNOWN_CATEGORIES = ("Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "Origin", "hour")
KNOWN_NUMBERS = ("CRSDepTime", "CRSArrTime", "CRSElapsedTime", "Distance", "late_inbound", "has_inbound")


def _log_loss(scored: DataFrame) -> float:
    given = F.get(vector_to_array("probability"), F.col("binaryLabel").cast("int"))
    return scored.agg(F.avg(-F.ln(given))).first()[0]


def _fit_penalties(splits: list[tuple[DataFrame, DataFrame]]) -> list[dict[float, tuple[float, PipelineModel]]]:
    """For each ``(train, test)``, per penalty: the log loss on ``test`` and the whole model.

    Category codes and deviations are learned on ``train`` alone, once for all penalties.
    """
    *scaling, learner = logistic_stages().getStages()
    stages = Pipeline(stages=[*feature_stages().getStages(), *scaling])
    prepared = []

    def fitted(penalty: float, split: int) -> tuple[float, PipelineModel]:
        prepare, rows, unseen = prepared[split]
        model = learner.copy({learner.regParam: penalty, learner.maxIter: MOST_ROUNDS}).fit(rows)
        return _log_loss(model.transform(unseen)), PipelineModel([*prepare.stages, model])

    try:
        for split in splits:
            prepare = stages.fit(split[0])
            rows, unseen = (prepare.transform(part).select("features", "binaryLabel") for part in split)
            rows = rows.coalesce(split[0].count() // ROWS_PER_TASK + 1)
            prepared.append((prepare, rows.cache(), unseen.cache()))
        # Small penalties take the most rounds, so they come first.
        fits = list(product(sorted(PENALTIES), range(len(splits))))
        run = inheritable_thread_target(splits[0][0].sparkSession)(fitted)
        with ThreadPool(min(FITS_AT_ONCE, len(fits))) as pool:
            found = dict(zip(fits, pool.starmap(run, fits, chunksize=1)))
    finally:
        for _, *parts in prepared:
            for part in parts:
                part.unpersist()
    return [{penalty: found[penalty, i] for penalty in PENALTIES} for i in range(len(splits))]


def delay_model_tuning(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Choose the logistic delay model's penalty by cross-validation over months, and save the chosen model.

    Each fold holds every third month; category codes and deviations are learned
    without it.  One row per penalty: its mean log loss over the folds, whether it
    was chosen (the least, ties to the larger penalty), and the log loss on 2008 after
    fitting on all of 2007, which plays no part in the choice.  ``model_dir`` defaults
    to a new folder under the shared checkpoint folder.
    """
    # Every fit reads the rows many times, so they are written in partitions of a good size first.
    train, test = (materialise(rows.hint("rebalance"), "flights") for rows in training_rows(spark, data_dir))
    fold = F.col("Month").cast("int") % FOLDS
    splits = [(train.where(fold != i), train.where(fold == i)) for i in range(FOLDS)]
    *folds, whole = _fit_penalties([*splits, (train, test)])
    losses = {penalty: sum(found[penalty][0] for found in folds) / FOLDS for penalty in PENALTIES}
    best = min(PENALTIES, key=lambda penalty: (losses[penalty], -penalty))
    whole[best][1].write().overwrite().save(model_dir or work_dir(spark, "tuned-delay-model"))
    return spark.createDataFrame(
        [(penalty, losses[penalty], penalty == best, whole[penalty][0]) for penalty in PENALTIES],
        "penalty double, cv_log_loss double, chosen boolean, test_log_loss double",
    )


def inbound_delays(typed: DataFrame) -> DataFrame:
    """``(file, line_no, inbound_delay)``: how late each flight's aircraft came in, as far as known when it is due to leave.

    The aircraft's flight just before on that day counts if it was to arrive here,
    in time.  Its delay is cut at the flight's own planned departure, since nobody
    knows more by then.  Null if there is no such flight or a value is missing.
    """
    flown = typed.where("NOT Cancelled AND NOT Diverted AND TailNum IS NOT NULL AND CRSDepTime IS NOT NULL")
    in_day = Window.partitionBy("TailNum", "Year", "Month", "DayofMonth").orderBy("CRSDepTime", "file", "line_no")

    def before(column: str) -> Column:
        return F.lag(column).over(in_day)

    linked = flown.select(
        "file",
        "line_no",
        "Origin",
        "CRSDepTime",
        *(before(column).alias(f"before_{column}") for column in ("Dest", "CRSDepTime", "CRSArrTime", "ArrDelay")),
    )
    feeds = (
        (F.col("before_Dest") == F.col("Origin"))
        & (F.col("before_CRSDepTime") <= F.col("before_CRSArrTime"))
        & (F.col("before_CRSArrTime") <= F.col("CRSDepTime"))
        & F.col("before_ArrDelay").isNotNull()
    )
    known = F.least("before_ArrDelay", F.col("CRSDepTime") - F.col("before_CRSArrTime"))
    return linked.select("file", "line_no", F.when(feeds, known).cast("int").alias("inbound_delay"))


def _known_before_departure(flights: DataFrame, inbound: DataFrame) -> DataFrame:
    """The cleaned flights with what the forecast may use, and their label."""
    return flights.join(inbound, ["file", "line_no"], "left").select(
        "file",
        "line_no",
        "year",
        "inbound_delay",
        *KNOWN_CATEGORIES[:-1],
        F.floor(F.col("CRSDepTime") / 60).cast("string").alias("hour"),
        *KNOWN_NUMBERS[:4],
        # An aircraft that comes in early doesn't leave early.
        F.greatest(F.coalesce("inbound_delay", F.lit(0)), F.lit(0)).alias("late_inbound"),
        F.col("inbound_delay").isNotNull().cast("int").alias("has_inbound"),
        (F.col("ArrDelay") > LATE_THRESHOLD).cast("double").alias("binaryLabel"),
    )


def preflight_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each 2008 arrival is late, from what is known when it is due to leave, learned from 2007."""
    inbound = inbound_delays(load_typed_flights(spark, data_dir))
    train, test = training_rows(spark, data_dir)
    rows = materialise(_known_before_departure(train.unionByName(test), inbound), "known-before-departure")
    codes, flags = [f"{c}_code" for c in KNOWN_CATEGORIES], [f"{c}_flags" for c in KNOWN_CATEGORIES]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=list(KNOWN_CATEGORIES), outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=flags),
            VectorAssembler(inputCols=[*flags, *KNOWN_NUMBERS], outputCol="features"),
            LogisticRegression(labelCol="binaryLabel", regParam=0.001),
        ]
    ).fit(rows.where(F.col("year") == 2007))
    scored = model.transform(rows.where(F.col("year") == 2008))
    late = F.get(vector_to_array("probability"), 1)
    return scored.select("file", "line_no", "inbound_delay", late.alias("probability"), "binaryLabel")
