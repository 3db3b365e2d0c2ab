"""How much the choice of baseline moves the load deviations."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.functions.arithmetic import nan_to_null, relative_deviation
from thermoload.operators.prepare import attach_state_load
from thermoload.operators.smoothing import MeanSpec, month_chunk, series_means
from thermoload.plans.model import LOAD_DECAY, MILD_BAND, SERIES_KEYS, SERIES_ORDER, effect_cte, working_days
from thermoload.plans.quality import state_daily_load
from thermoload.storage import dataset_path

DECAYS = (0.99, 0.995, 0.998)
BANDS = ((19.0, 26.0), (20.0, 25.0), (21.0, 24.0))


def deviations_by_choice(
    working: DataFrame, state_load: DataFrame, decays: Sequence[float] = DECAYS, bands: Sequence[tuple[float, float]] = BANDS,
    usual: tuple[float, tuple[float, float]] = (LOAD_DECAY, MILD_BAND),
) -> DataFrame:
    """Both load deviations of every working day under every pair of decay and mild band.

    ``usual`` is the pair that the others are compared with; its deviations stand
    beside each row's own.  All pairs are means over the same series, so one pass
    finds them and the working days are kept once, not once per pair.
    """
    joined = attach_state_load(working, state_load.where(F.col("obs_date").isNotNull()))
    rows = joined.select(*SERIES_KEYS, *SERIES_ORDER, "t_mean", "load_gwh", "state_mw")
    load, state_mw = nan_to_null(F.col("load_gwh")), nan_to_null(F.col("state_mw"))
    choices = [(decay, band) for decay in decays for band in bands]
    specs = []
    for i, (decay, (low, high)) in enumerate(choices):
        counts = (F.col("t_mean") > low) & (F.col("t_mean") < high) & (load != 0)
        specs += [
            MeanSpec(f"baseline_{i}", F.col("load_gwh"), counts, decay),
            MeanSpec(f"state_baseline_{i}", F.col("state_mw"), counts & state_mw.isNotNull(), decay),
        ]
    means = series_means(rows, SERIES_KEYS, SERIES_ORDER, month_chunk("obs_date"), specs, position=None)

    def deviations(i: int, load: str, state: str) -> list[Column]:
        return [relative_deviation("load_gwh", f"baseline_{i}").alias(load), relative_deviation("state_mw", f"state_baseline_{i}").alias(state)]

    each = [
        F.struct(
            F.lit(float(decay)).alias("decay"), F.lit(float(low)).alias("mild_low"), F.lit(float(high)).alias("mild_high"),
            *deviations(i, "deviation", "state_deviation"),
        )
        for i, (decay, (low, high)) in enumerate(choices)
    ]
    compared = deviations(choices.index(usual), "usual", "state_usual")
    return means.select("station", "obs_date", *compared, F.inline(F.array(*each)))


def compare_choices(deviations: DataFrame) -> DataFrame:
    """Per station, year and choice: mean deviations and how far they lie from those of the usual choice."""
    return deviations.groupBy("station", F.year("obs_date").alias("year"), "decay", "mild_low", "mild_high").agg(
        F.count("*").alias("rows"),
        F.avg("deviation").alias("mean_deviation"), F.avg("state_deviation").alias("mean_state_deviation"),
        F.avg(F.abs(F.col("deviation") - F.col("usual"))).alias("deviation_shift"),
        F.avg(F.abs(F.col("state_deviation") - F.col("state_usual"))).alias("state_deviation_shift"),
    )


def baseline_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Store every working day's deviations for nine choices of baseline and compare them per station and year."""
    path = dataset_path(spark, folder, f"baseline_choices/{uuid.uuid4().hex}")
    deviations_by_choice(working_days(spark, folder, None), state_daily_load(spark, folder)).write.parquet(path)
    return compare_choices(spark.read.parquet(path))


_WEIGHT = "pow(c.decay, a.pos - b.pos)"

BASELINE_SENSITIVITY_SQL = f"""WITH {effect_cte(None)},
choices AS (
  SELECT * FROM (VALUES (0.99::DOUBLE), (0.995), (0.998)) d(decay), (VALUES (19::DOUBLE, 26::DOUBLE), (20, 25), (21, 24)) m(mild_low, mild_high)
),
counted AS (
  SELECT a.rid, c.decay, c.mild_low, c.mild_high,
         sum(b.load_gwh * {_WEIGHT}) / sum({_WEIGHT}) AS baseline,
         sum(b.state_mw * {_WEIGHT}) / sum(CASE WHEN b.state_mw IS NOT NULL THEN {_WEIGHT} END) AS state_baseline
  FROM flags a JOIN flags b ON a.station = b.station AND b.pos <= a.pos
  JOIN choices c ON b.t_mean > c.mild_low AND b.t_mean < c.mild_high AND b.load_gwh <> 0
  GROUP BY ALL
),
chosen AS (
  SELECT f.rid, f.station, year(f.obs_date) AS year, c.decay, c.mild_low, c.mild_high,
         CASE WHEN m.baseline <> 0 THEN (f.load_gwh - m.baseline) / m.baseline END AS deviation,
         CASE WHEN m.state_baseline <> 0 THEN (f.state_mw - m.state_baseline) / m.state_baseline END AS state_deviation
  FROM flags f CROSS JOIN choices c
  LEFT JOIN counted m ON m.rid = f.rid AND m.decay = c.decay AND m.mild_low = c.mild_low
)
SELECT x.station, CAST(x.year AS INTEGER) AS year, x.decay, x.mild_low, x.mild_high, count(*) AS rows,
       avg(x.deviation) AS mean_deviation, avg(x.state_deviation) AS mean_state_deviation,
       avg(abs(x.deviation - u.deviation)) AS deviation_shift,
       avg(abs(x.state_deviation - u.state_deviation)) AS state_deviation_shift
FROM chosen x JOIN chosen u ON u.rid = x.rid AND u.decay = 0.995 AND u.mild_low = 20 GROUP BY ALL"""
