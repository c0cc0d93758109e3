"""Whether the next bar closes higher or lower, by logistic regression on the last hours.

The inputs of a bar are sums over the bars of its series in the last twelve
hours, as Spark window frames over time.  One model is fitted on all series,
which the inputs allow since they are ratios.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["symbol", "timeframe"]
HOURS = 12
INPUTS = ["move", "last_move", "from_mean", "spread", "place", "body", "wick", "busy", "evening_sine", "evening_cosine"]


def direction_inputs(history: DataFrame, test_size: float = 0.15, hours: int = HOURS) -> DataFrame:
    """Inputs, the direction that followed (``up``, ``down`` or null) and the split of every bar.

    ``history`` has candles by series and ``ts``.  A missing or infinite input
    counts as zero.
    """
    series = Window.partitionBy(*SERIES).orderBy("ts")
    clock = F.unix_micros("ts")
    recent = Window.partitionBy(*SERIES).orderBy(clock).rangeBetween(1 - hours * 3_600_000_000, 0)
    n, after = F.count(F.lit(1)).over(Window.partitionBy(*SERIES)), F.lead("close").over(series)
    before_in_time = clock - F.lag(clock).over(series) < hours * 3_600_000_000
    rows = history.select(*SERIES, "ts", "open", "high", "low", "close", "volume").withColumns({
        "first": F.first("close").over(recent), "mean_close": F.avg("close").over(recent), "top": F.max("high").over(recent),
        "bottom": F.min("low").over(recent), "deviation": F.stddev_pop("close").over(recent), "mean_volume": F.avg("volume").over(recent),
        "before": F.when(before_in_time, F.lag("close").over(series)), "after": after, "row": F.row_number().over(series), "n": n})
    close, hour = F.col("close"), (F.hour("ts") + F.minute("ts") / 60) * (F.pi() / 12)
    ratio = lambda a, b: F.try_divide(a, b)
    inputs = dict(zip(INPUTS, [
        ratio(close, F.col("first")) - 1, ratio(close, F.col("before")) - 1, ratio(close, F.col("mean_close")) - 1, ratio(F.col("deviation"), F.col("mean_close")),
        ratio(close - F.col("bottom"), F.col("top") - F.col("bottom")), ratio(close, F.col("open")) - 1,
        ratio(F.col("high") + F.col("low"), 2 * close) - 1, ratio(F.col("volume"), F.col("mean_volume")), F.sin(hour), F.cos(hour)]))
    sane = lambda c: F.when(F.abs(c) < 1e9, c).otherwise(0.0)
    n_train = F.floor(F.col("n").cast("double") * (1 - float(test_size)))
    actual = F.when(F.col("after") > close, "up").when(F.col("after") < close, "down")
    # A training bar's next bar is a training bar too, so nothing of the rest is learned from.
    split = F.when(F.col("row") < n_train, "train").when(F.col("row") > n_train, "rest")
    return rows.select(*SERIES, "ts", "close", actual.alias("actual"), split.alias("split"), *(sane(c).alias(name) for name, c in inputs.items()))


def fit_direction(rows: DataFrame, path: str) -> PipelineModel | None:
    """Fit on the training rows that have a direction and save the model as ``path``; none if only one direction occurs."""
    train = rows.where("split = 'train' and actual is not null").withColumn("label", (F.col("actual") == "up").cast("double"))
    if train.select("label").distinct().count() < 2:
        return None
    fitted = Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), StandardScaler(inputCol="inputs", outputCol="scaled", withMean=True),
                            LogisticRegression(featuresCol="scaled", regParam=0.01)]).fit(train)
    fitted.write().save(path)
    return PipelineModel.load(path)


def forecast_direction(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add ``p_up``, the probability that the next bar closes higher; one half without a model."""
    if model is None:
        return rows.withColumn("p_up", F.lit(0.5))
    return model.transform(rows).withColumn("p_up", vector_to_array("probability")[1]).select(*rows.columns, "p_up")


def direction_scores(forecasts: DataFrame) -> DataFrame:
    """Accuracy and log loss per series, over the bars whose direction is known."""
    up = F.col("actual") == "up"
    p = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), F.when(up, F.col("p_up")).otherwise(1 - F.col("p_up"))))
    return forecasts.where("actual is not null").groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg(((F.col("p_up") >= 0.5) == up).cast("double")).alias("accuracy"), F.avg(-F.log(p)).alias("log_loss"))
