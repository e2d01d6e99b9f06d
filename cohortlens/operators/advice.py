"""Lifestyle advice based on a subject's latest readings, smoking status and change from baseline.

The wording is general health guidance, and needs a clinician's approval before it is sent to anyone.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import first_matching_label
from cohortlens.functions.measures import positive_or_null
from cohortlens.functions.risk import HEALTHY_LIMITS
from cohortlens.operators.visits import first_non_null, last_non_null


@dataclass(frozen=True)
class AdviceTopic:
    """A measure to advise on, with its thresholds for a high reading and for a notable change."""

    name: str
    column: str
    high_from: float
    notable_change: float
    habit: str


ADVICE_TOPICS = (
    AdviceTopic(
        "blood pressure",
        "resting_bp",
        140,
        8,
        "Use less salt, limit alcohol and walk briskly every day.",
    ),
    AdviceTopic(
        "cholesterol", "cholesterol", 240, 15, "Eat less saturated fat and more fibre."
    ),
    AdviceTopic(
        "weight",
        "bmi",
        30,
        1,
        "Choose smaller portions and be active for 150 minutes a week.",
    ),
)

# Message template for each finding, ordered from most to least urgent.
ADVICE_BY_FINDING = {
    "smoking": "Stopping smoking is the best thing you can do for your heart. Ask for support.",
    "high_and_rising": "Your {name} is high and has risen: see your doctor soon. {habit}",
    "high": "Your {name} is high: talk to your doctor. {habit}",
    "high_but_falling": "Your {name} is coming down but is still high: talk to your doctor. {habit}",
    "raised_and_rising": "Your {name} is above the healthy range and has risen. {habit}",
    "raised": "Your {name} is above the healthy range. {habit}",
    "raised_but_falling": "Your {name} is coming down towards the healthy range. {habit}",
    "nearing_limit": "Your {name} has risen and is nearing its limit. {habit}",
    "unmeasured": "Have your {name} measured at your next visit.",
    "quit": "You have stopped smoking. Staying smoke-free keeps lowering your risk.",
    "recovered": "Your {name} is back below its limit. Keep it there.",
    "healthy": "No reading is raised. Keep up your habits.",
}
_URGENCY_RANKS = {finding: rank for rank, finding in enumerate(ADVICE_BY_FINDING)}


def _build_finding_struct(
    topic_index: int, conditions: Mapping[str, Column], reading: Column, change: Column
) -> Column:
    """Build the finding for one topic as a struct that sorts by urgency."""
    urgency = first_matching_label(
        {_URGENCY_RANKS[name]: cond for name, cond in conditions.items()},
        _URGENCY_RANKS["healthy"],
    )
    return F.struct(
        urgency.alias("urgency"),
        F.lit(topic_index).alias("topic"),
        reading.cast("double").alias("reading"),
        change.cast("double").alias("change"),
    )


def _build_measure_finding(topic_index: int, topic: AdviceTopic) -> Column:
    baseline = F.col(f"first_{topic.column}")
    latest = F.col(topic.column)
    limit = HEALTHY_LIMITS[topic.column]
    change = latest - baseline
    is_high = latest >= topic.high_from
    is_elevated = latest >= limit
    is_rising = change >= topic.notable_change
    is_falling = change <= -topic.notable_change
    conditions = {
        "high_and_rising": is_high & is_rising,
        "high_but_falling": is_high & is_falling,
        "high": is_high,
        "raised_and_rising": is_elevated & is_rising,
        "raised_but_falling": is_elevated & is_falling,
        "raised": is_elevated,
        "nearing_limit": is_rising & (latest >= limit - topic.notable_change),
        "recovered": is_falling & (baseline >= limit),
        "unmeasured": latest.isNull(),
    }
    return _build_finding_struct(topic_index, conditions, latest, change)


def lifestyle_recommendations(patients: DataFrame) -> DataFrame:
    """Return one or more recommendations per subject, ranked with the most urgent first.

    Each row has the topic and finding, plus the latest reading and change from baseline that triggered
    it. Zero readings are treated as missing, and undated records as older than dated ones.
    """
    smoker = F.when(F.col("smoker").isin(0, 1), F.col("smoker"))
    subjects = (
        patients.filter(F.isnotnull("subject_id"))
        .groupBy("subject_id")
        .agg(
            last_non_null(smoker).alias("smoker"),
            F.bool_or(smoker == 1).alias("has_smoked"),
            *(
                first_non_null(positive_or_null(topic.column)).alias(
                    f"first_{topic.column}"
                )
                for topic in ADVICE_TOPICS
            ),
            *(
                last_non_null(positive_or_null(topic.column)).alias(topic.column)
                for topic in ADVICE_TOPICS
            ),
        )
    )
    smoking_conditions = {"smoking": F.col("smoker") == 1, "quit": F.col("has_smoked")}
    findings = [_build_finding_struct(0, smoking_conditions, F.lit(None), F.lit(None))]
    findings += [
        _build_measure_finding(index, topic)
        for index, topic in enumerate(ADVICE_TOPICS, start=1)
    ]
    topic_params = [{"name": "smoking", "habit": ""}, *map(vars, ADVICE_TOPICS)]
    messages = [
        [template.format(**params) for template in ADVICE_BY_FINDING.values()]
        for params in topic_params
    ]

    # Healthy findings sort last, so one comes first only for a subject with no other finding.
    topic_index = F.col("item.topic")
    urgency = F.col("item.urgency")
    is_healthy = urgency == _URGENCY_RANKS["healthy"]
    return (
        subjects.select(
            "subject_id",
            F.posexplode(F.sort_array(F.array(*findings))).alias("index", "item"),
        )
        .filter(~is_healthy | (F.col("index") == 0))
        .select(
            "subject_id",
            (F.col("index") + 1).alias("priority"),
            F.when(is_healthy, "general")
            .otherwise(F.lit([p["name"] for p in topic_params])[topic_index])
            .alias("topic"),
            F.lit(list(ADVICE_BY_FINDING))[urgency].alias("finding"),
            "item.reading",
            "item.change",
            F.lit(messages)[topic_index][urgency].alias("advice"),
        )
    )
