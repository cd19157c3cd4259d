"""Supervised models that are fitted on one period of raw hourly data and can be applied to any.

Features come from readings that precede the prediction target, so evaluating a model on dates
after its training period is free of data leakage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lead,
    least,
    lit,
    log1p,
    rint,
    when,
)

from veleta.functions.clock import (
    HOURS_PER_DAY,
    to_epoch_day,
    epoch_hour_to_day,
    hour_of_day,
    hour_text,
)
from veleta.functions.numeric import truncated
from veleta.functions.weather import (
    WIND_ALERT_THRESHOLD_KMH,
    PHYSICAL_LIMITS,
    is_wind_alert,
    null_if_out_of_range,
)
from veleta.operators.series import (
    value_at_offset,
    unbounded_window,
    with_window_columns,
)
from veleta.operators.versions import get_latest_readings, measured
from veleta.schemas import (
    CONTINUOUS_MEASURES,
    HUMIDITY,
    PRECIPITATION,
    TEMPERATURE,
    WEATHER_CODE,
    WIND,
)
from veleta.sources.scratch import cached

# Length in days of the rolling average that defines each hour's normal temperature.
_NORMAL_DAYS = 14

# Departures further than this from the day's mean departure are treated as bad data and clipped.
_SPIKE_THRESHOLD_C = 8.0

# Rolling mean wind features of the alert model, with their window lengths in hours.
_WIND_WINDOW_HOURS = {"wind_now": 1, "wind_3h": 3, "wind_12h": 12}

# Wind speeds above this add no predictive signal and are more often bad data than storms.
_WIND_CEILING_KMH = 120.0

# Divided by the sample count, this exceeds the best information gain that a few hundred candidate
# splits achieve on pure noise.
_PROBABILITY_GAIN = 10.0

# A fixed partition count is enough: aggregated training sets are bounded regardless of input size.
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LinearScore:
    """A linear predictor with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def column(self) -> Column:
        """Return the score as a column expression."""
        # Round the coefficients because their last digits depend on task completion order.
        terms = [round(weight, 6) * col(name) for name, weight in self.weights.items()]
        return sum(terms, lit(round(self.intercept, 6)))


@dataclass(frozen=True)
class TemperatureModel:
    """Predicts hourly temperature one day ahead.

    The prediction is the hour's recent normal plus a linear function of the previous day's
    departures from normal: at the same hour, all day, in the evening and in the last two hours. The
    last three also interact with the hour of day, so their effect can decay over the predicted day.
    """

    correction: LinearScore

    @classmethod
    def fit(cls, raw: DataFrame) -> "TemperatureModel":
        """Fit by least squares. With no samples, fall back to the previous day's temperature."""
        samples = _build_temperature_samples(raw)
        features = [name for name in samples.columns if name.startswith("departure")]
        fitted = _fit_least_squares(samples, features, col("actual") - col("normal"))
        return cls(fitted or LinearScore(0.0, {"departure": 1.0}))

    def predict(self, raw: DataFrame, since: str) -> DataFrame:
        """Return `predicted`, `actual` and the previous-day `baseline` from `since` onwards."""
        samples = _build_temperature_samples(
            _filter_since(raw, since, days_earlier=_NORMAL_DAYS)
        )
        return samples.filter(col("actual_date") >= since).select(
            "ciudad",
            hour_text(col("hour") + HOURS_PER_DAY).alias("time"),
            "actual",
            col(TEMPERATURE).alias("baseline"),
            (col("normal") + self.correction.column()).alias("predicted"),
        )


@dataclass(frozen=True)
class WindAlertModel:
    """Predicts the probability of a wind alert `lead_hours` ahead from recent wind speeds."""

    log_odds: LinearScore | None
    lead_hours: int

    @classmethod
    def fit(cls, raw: DataFrame, lead_hours: int = 3) -> "WindAlertModel":
        """Fit a logistic regression. With no samples, fall back to the current alert state."""
        label = col("actual").cast("double").alias("label")
        with cached(
            _aggregate_duplicate_samples(
                _build_wind_samples(raw, lead_hours).select(label, *_WIND_WINDOW_HOURS)
            )
        ) as training:
            if training.isEmpty():
                return cls(None, lead_hours)
            estimator = LogisticRegression(weightCol="count", regParam=1e-4)
            fitted = estimator.fit(
                _build_assembler(_WIND_WINDOW_HOURS).transform(training)
            )
        weights = dict(zip(_WIND_WINDOW_HOURS, fitted.coefficients.toArray().tolist()))
        return cls(LinearScore(fitted.intercept, weights), lead_hours)

    def predict(self, raw: DataFrame, since: str) -> DataFrame:
        """Return each reading's alert `probability` and `actual` outcome from `since` onwards."""
        samples = _build_wind_samples(
            _filter_since(raw, since, days_earlier=1), self.lead_hours
        )
        if self.log_odds:
            probability = 1 / (1 + exp(-self.log_odds.column()))
        else:
            probability = is_wind_alert(WIND).cast("double")
        return samples.filter(
            epoch_hour_to_day(col("hour")) >= to_epoch_day(lit(since))
        ).select(
            "ciudad",
            hour_text(col("hour")).alias("time"),
            "actual",
            probability.alias("probability"),
        )


@dataclass(frozen=True)
class WeatherCodeModel:
    """Predicts a reading's weather code from its other four measures with a decision tree."""

    tree: PipelineModel | None

    @classmethod
    def fit(cls, raw: DataFrame, max_depth: int = 8) -> "WeatherCodeModel":
        """Fit on readings that have all five measures. With no samples, the model predicts null."""
        labelled = (
            _build_weather_code_samples(raw)
            .select("actual", *CONTINUOUS_MEASURES)
            .dropna()
        )
        with cached(_aggregate_duplicate_samples(labelled)) as training:
            num_samples = training.agg(F.sum("count")).first()[0]
            if not num_samples:
                return cls(None)
            label_indexer = StringIndexer(inputCol="actual", outputCol="label").fit(
                training
            )
            estimator = DecisionTreeClassifier(
                weightCol="count",
                maxDepth=max_depth,
                maxBins=160,
                minInfoGain=_PROBABILITY_GAIN / num_samples,
                seed=0,
            )
            stages = [
                _build_assembler(CONTINUOUS_MEASURES),
                estimator,
                IndexToString(
                    inputCol="prediction", outputCol="code", labels=label_indexer.labels
                ),
            ]
            return cls(Pipeline(stages=stages).fit(label_indexer.transform(training)))

    def predict(self, raw: DataFrame, since: str) -> DataFrame:
        """Predict all missing codes ("imputed") and known codes from `since` onwards ("test")."""
        has_code = col("actual").isNotNull()
        samples = _build_weather_code_samples(raw).filter(
            ~has_code | (col("fecha") >= since)
        )
        predictions = (
            self.tree.transform(samples)
            if self.tree
            else samples.withColumn("code", lit(None))
        )
        return predictions.select(
            "ciudad",
            hour_text(col("hour")).alias("time"),
            when(has_code, "test").otherwise("imputed").alias("role"),
            "actual",
            col("code").cast("long").alias("predicted"),
        )


Model = TemperatureModel | WindAlertModel | WeatherCodeModel


def held_out(model_class: type[Model], raw: DataFrame, cutoff: str) -> DataFrame:
    """Fit a model on the dates before `cutoff` and predict from that date onwards."""
    training = raw.filter((col("fecha") < cutoff) & (col("time") < cutoff))
    return model_class.fit(training).predict(raw, since=cutoff)


def _build_temperature_samples(raw: DataFrame) -> DataFrame:
    """Return readings with their features and the `actual` temperature 24 hours later."""
    celsius = col(TEMPERATURE)
    hour_slot = col("slot")
    departure = col("departure")
    hour_window = Window.partitionBy("ciudad", hour_slot).orderBy("day")
    day_window = unbounded_window(["ciudad", "day"], "slot")

    def mean_departure(from_hour: int) -> Column:
        return avg(when(hour_slot >= from_hour, departure)).over(day_window)

    daily_features = {
        "departure_all_day": mean_departure(0),
        "departure_evening": coalesce(mean_departure(18), mean_departure(0)),
        "departure_late": coalesce(
            mean_departure(22), mean_departure(18), mean_departure(0)
        ),
    }
    normal = avg(celsius).over(hour_window.rangeBetween(1 - _NORMAL_DAYS, 0))
    daily_mean = mean_departure(0)
    despiked = _clip(
        departure, daily_mean - _SPIKE_THRESHOLD_C, daily_mean + _SPIKE_THRESHOLD_C
    )
    return (
        get_latest_readings(raw, TEMPERATURE, "fecha")
        .filter(null_if_out_of_range(TEMPERATURE).isNotNull())
        # Both windows share one shuffle. After deduplication a city has at most 24 readings a day.
        .repartition("ciudad")
        .withColumns(
            {"day": epoch_hour_to_day(col("hour")), "slot": hour_of_day(col("hour"))}
        )
        .withColumns(
            {
                "normal": normal,
                "actual": value_at_offset(celsius, 1, hour_window),
                "actual_date": lead("fecha").over(hour_window),
            }
        )
        .withColumn("departure", celsius - col("normal"))
        .withColumn("departure", despiked)
        .withColumns(daily_features)
        .withColumns(
            {f"{name}_fading": col(name) * hour_slot for name in daily_features}
        )
        .filter(col("actual").isNotNull())
    )


def _build_wind_samples(raw: DataFrame, lead_hours: int) -> DataFrame:
    """Return readings with rolling mean winds in whole km/h and the alert `lead_hours` later."""
    kmh = _clip(col(WIND), 0.0, _WIND_CEILING_KMH)

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        means = {
            name: rint(avg(kmh).over(window.rangeBetween(1 - hours, 0)))
            for name, hours in _WIND_WINDOW_HOURS.items()
        }
        return {
            **means,
            "actual": value_at_offset(WIND, lead_hours, window)
            > WIND_ALERT_THRESHOLD_KMH,
        }

    lookback_hours = max(_WIND_WINDOW_HOURS.values())
    samples = with_window_columns(
        measured(raw, WIND), build_columns, behind=lookback_hours, ahead=lead_hours
    )
    return samples.dropna(subset="actual")


def _build_weather_code_samples(raw: DataFrame) -> DataFrame:
    """Return readings that have all four continuous measures, binned, with their `actual` code."""
    clipped = {
        name: _clip(
            col(name), PHYSICAL_LIMITS[name].least, PHYSICAL_LIMITS[name].greatest
        )
        for name in CONTINUOUS_MEASURES
    }
    # Bins are narrowest for light rain, where a few tenths of a millimetre change the code.
    binned = {
        TEMPERATURE: ceil(clipped[TEMPERATURE]),
        HUMIDITY: floor(clipped[HUMIDITY] / 2),
        WIND: ceil(clipped[WIND] / 5),
        PRECIPITATION: ceil(log1p(clipped[PRECIPITATION]) * 16),
    }
    return (
        get_latest_readings(raw, *CONTINUOUS_MEASURES, WEATHER_CODE, "fecha")
        .dropna(subset=CONTINUOUS_MEASURES)
        .withColumns({**binned, "actual": truncated(WEATHER_CODE)})
    )


def _filter_since(raw: DataFrame, since: str, days_earlier: int) -> DataFrame:
    start_date = date.fromisoformat(since) - timedelta(days=days_earlier)
    return raw.filter(col("time") >= start_date.isoformat())


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _aggregate_duplicate_samples(samples: DataFrame) -> DataFrame:
    """Collapse duplicate samples into one row with a `count`, partitioned and sorted by value.

    This bounds the cost of each training iteration regardless of history length, and ensures that
    the same training rows always produce the same model.
    """
    counts = samples.groupBy(*samples.columns).count()
    return counts.repartition(_TRAINING_TASKS, *samples.columns).sortWithinPartitions(
        *samples.columns
    )


def _fit_least_squares(
    samples: DataFrame, features: Sequence[str], target: Column
) -> LinearScore | None:
    """Solve the normal equations, built in one aggregation. Return None if there are no samples."""
    terms = [lit(1.0), *map(col, features)]
    sums = samples.agg(
        *[array(*[F.sum(a * b) for b in (*terms, target)]) for a in terms]
    ).first()
    if sums[0][0] is None:
        return None
    equations = np.array(list(sums))
    intercept, *weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], 1e-10)[
        0
    ].tolist()
    return LinearScore(intercept, dict(zip(features, weights)))
