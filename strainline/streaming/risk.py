"""Streaming jobs that incrementally update alerts and predictions from records and check-ins."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainline import schemas
from strainline.model.classifier import predict_with_stored, probability
from strainline.operators.checkins import get_last_n_rows, match_days_salted
from strainline.operators.daily import aggregate_daily_metrics
from strainline.operators.features import (
    CHRONIC_WINDOW_SIZE,
    feature_columns,
    trailing_row_frames,
)
from strainline.operators.scoring import (
    HIGH_RISK_THRESHOLD,
    STANDARD_RULES,
    Rule,
    get_earliest_change_dates,
    rescore_since,
)
from strainline.schemas import DAY_KEY
from strainline.session import run_concurrently
from strainline.sources.scratch import materialize
from strainline.sources.versioned import prefilter_by_join_keys
from strainline.streaming.job import StreamJob

_ALERTS_SCHEMA = {**schemas.DAY_KEY_SCHEMA, "checkin_id": "bigint", "risk_score": "int"}
_PREDICTIONS_SCHEMA = {
    "subject_id": "bigint",
    "model_name": "string",
    "local_date": "date",
    "checkin_id": "bigint",
    "predicted_level": "string",
    "p_high": "double",
    "matched_checkins": "bigint",
}


class RiskAlertsJob(StreamJob):
    """Maintains a table of high-risk check-ins from a record stream and a check-in stream.

    A day's records and check-ins may arrive in either order. Each new row causes its subject to be
    rescored from that date onward, which can insert, update or delete alerts.
    """

    def __init__(
        self, spark: SparkSession, output: str, rules: Sequence[Rule] = STANDARD_RULES
    ):
        super().__init__(spark, output)
        self.rules = rules
        self.days = self.keyed_table("daily_metrics", schemas.DAILY_SCHEMA, DAY_KEY)
        self.checkins = self.append_table(
            "checkins", schemas.CHECKINS_SCHEMA, [*DAY_KEY, "checkin_id"]
        )
        self.alerts = self.keyed_table(
            "alerts", _ALERTS_SCHEMA, [*DAY_KEY, "checkin_id"]
        )

    def prepare(self, records: DataFrame, checkins: DataFrame) -> DataFrame:
        dated_checkins = checkins.filter(F.col("local_date").isNotNull())
        return aggregate_daily_metrics(records).unionByName(
            dated_checkins, allowMissingColumns=True
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        is_daily_row = F.col("checkin_id").isNull()
        batch = materialize(batch, "arrivals")
        run_concurrently(
            self.spark,
            partial(self.days.upsert, version, batch.filter(is_daily_row)),
            partial(self.checkins.append, version, batch.filter(~is_daily_row)),
        )
        change_dates = get_earliest_change_dates(batch)
        daily_df = self.days.read_for(
            change_dates.select("subject_id"), before=version + 1
        )
        checkins_df = prefilter_by_join_keys(
            self.checkins.read(), change_dates, "subject_id"
        )
        rescored_df = rescore_since(daily_df, checkins_df, change_dates, self.rules)
        existing_alerts = self.alerts.read_for(change_dates, before=version)
        self.alerts.revise(
            version,
            existing_alerts.filter(F.col("local_date") >= F.col("since")),
            rescored_df.filter(F.col("risk_score") >= HIGH_RISK_THRESHOLD),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LatestPredictionsJob(StreamJob):
    """Maintains each stored classifier's prediction for every subject's latest streamed check-in.

    The features depend only on the subject's last few matched rows, so only those are retained.
    """

    def __init__(
        self, spark: SparkSession, output: str, days: DataFrame, models: DataFrame
    ):
        super().__init__(spark, output)
        self.days, self.models = days, models
        recent_schema = {**schemas.MATCHED_SCHEMA, "matched_checkins": "bigint"}
        self.recent = self.keyed_table("recent_checkins", recent_schema, ["subject_id"])
        self.predictions = self.keyed_table(
            "predictions", _PREDICTIONS_SCHEMA, ["subject_id"]
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        matched_df = match_days_salted(
            prefilter_by_join_keys(self.days, batch, *DAY_KEY), batch
        )
        incoming_df = materialize(
            matched_df.select(*schemas.MATCHED_SCHEMA), "arrivals"
        )
        self.recent.upsert(version, self._recent_with(incoming_df, version))
        changed_df = self.recent.changed_in(version)
        self.predictions.upsert(version, self._predict_latest(changed_df))

    def result(self) -> DataFrame:
        return self.predictions.read()

    def _recent_with(self, incoming_df: DataFrame, version: int) -> DataFrame:
        new_counts = incoming_df.groupBy("subject_id").agg(F.count("*").alias("added"))
        existing_df = self.recent.read_for(
            new_counts.select("subject_id"), before=version
        )
        previous_counts = existing_df.groupBy("subject_id").agg(
            F.max("matched_checkins").alias("earlier")
        )
        total_counts = new_counts.join(previous_counts, "subject_id", "left").select(
            "subject_id",
            (F.col("added") + F.zeroifnull("earlier")).alias("matched_checkins"),
        )
        candidates_df = existing_df.drop("matched_checkins").unionByName(incoming_df)
        return get_last_n_rows(candidates_df, CHRONIC_WINDOW_SIZE).join(
            total_counts, "subject_id"
        )

    def _predict_latest(self, recent_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("subject_id").orderBy("local_date", "checkin_id")
        latest_df = get_last_n_rows(
            recent_df.withColumns(feature_columns(trailing_row_frames(window))), 1
        )
        predictions_df = predict_with_stored(latest_df, self.models).dropna(
            subset="predicted_level"
        )
        return predictions_df.withColumn("p_high", probability("high"))
