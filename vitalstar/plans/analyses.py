"""Parameterised analyses over the star model.

Each function takes a model (built from raw extracts or read from a published
load) and returns a lazy DataFrame. Measure IDs, years, topics and thresholds are
parameters; the defaults are the analyses' standard settings and are checked
against the catalog by :func:`vitalstar.plans.audits.stale_parameter_check`.

Plans follow one pattern: narrow the facts to what the analysis needs (only the
named measures, topic or year are read), aggregate per facility or group with
map-side combining, and join the entity dimension on its key. Windows run only
over already-aggregated rows (one per state or per state and measure), never over
facts; the one fact-level ranking uses the distributed bucket operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstar.functions.text import ilike_ascii, round_half_up
from vitalstar.operators.buckets import position_buckets, ranked_positions
from vitalstar.operators.least_squares import least_squares_cuts
from vitalstar.operators.nearest import nearest_partners
from vitalstar.operators.redraws import redrawn_sums
from vitalstar.operators.similar_names import best_matches
from vitalstar.session import checkpoint_root, stored

STATE_RANKING_MEASURE = "COMPLICATIONS_AND_DEATHS__DTH_30_CARD"
THEN_MEASURE = "LEGACY2011_MORTALITY_HEART_ATTACK"
NOW_MEASURE = "COMPLICATIONS_AND_DEATHS__DTH_30_CARD"
WORST_MEASURE_A = "HAIS__INF_5_SIR"
WORST_MEASURE_B = "COMPLICATIONS_AND_DEATHS__DTH_30_CARD"
COHORT_TOPIC = "Complications_and_Deaths"
COHORT_SELECTORS = (
    "COMPLICATIONS_AND_DEATHS__DTH_30_CARD",
    "COMPLICATIONS_AND_DEATHS__DTH_30_HFAIL",
    "COMPLICATIONS_AND_DEATHS__DTH_30_LUNG",
    "COMPLICATIONS_AND_DEATHS__DTH_30_BRAIN",
)
COHORT_COLUMNS = ("avg_ami_mortality", "avg_hf_mortality", "avg_copd_mortality", "avg_stroke_mortality")
PENALTY_MEASURES = ("HAIS__INF_1_SIR", "HAIS__INF_2_SIR", "HAIS__INF_5_SIR")
PENALTY_COLUMNS = ("avg_clabsi_sir", "avg_cauti_sir", "avg_mrsa_sir")
COVERAGE_YEAR = 2026
PIVOT_MEASURES = (
    "COMPLICATIONS_AND_DEATHS__DTH_30_CARD",
    "COMPLICATIONS_AND_DEATHS__DTH_30_HFAIL",
    "COMPLICATIONS_AND_DEATHS__DTH_30_LUNG",
    "COMPLICATIONS_AND_DEATHS__DTH_30_BRAIN",
    "HAIS__INF_5_SIR",
)
# Death-rate pairs shared by both eras: condition, 2011 measure, 2026 measure.
ERA_CONDITIONS = (
    ("heart_attack", "LEGACY2011_MORTALITY_HEART_ATTACK", "COMPLICATIONS_AND_DEATHS__DTH_30_CARD"),
    ("heart_failure", "LEGACY2011_MORTALITY_HEART_FAILURE", "COMPLICATIONS_AND_DEATHS__DTH_30_HFAIL"),
    ("pneumonia", "LEGACY2011_MORTALITY_PNEUMONIA", "COMPLICATIONS_AND_DEATHS__DTH_30_PNEU"),
)

DISCHARGES_TOPIC = "Readmissions_Reduction_Program"
DISCHARGES_SUFFIX = "__NUMBER_OF_DISCHARGES"
INFECTIONS = tuple(f"INF_{k}" for k in range(1, 7))
ATTRIBUTES = ("state", "county", "hospital_type", "hospital_ownership", "emergency_services")
#: Groups of measures that star ratings weigh equally; in all of them higher is worse.
RATED_MEASURES = {
    "deaths": tuple(f"COMPLICATIONS_AND_DEATHS__DTH_30_{c}" for c in ("CARD", "HFAIL", "LUNG", "BRAIN", "PNEU", "BYPASS")),
    "infections": tuple(f"HAIS__INF_{k}_SIR" for k in range(1, 7)),
    "readmissions": tuple(f"READMISSIONS_REDUCTION_PROGRAM__RDM_30_{c}_RRP__EXCESS_READMISSION_RATIO"
                          for c in ("CARD", "HFAIL", "PNEU", "LUNG", "BYPASS", "HIPKNEE")),
}


def _reported(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("value").isNotNull())


def _states(model) -> DataFrame:
    return model.hospital_dimension.select("facility_id", "state")


def _ranking_frame(per_group: DataFrame, partition: list[str], min_entities: int) -> DataFrame:
    """Rank groups by rounded mean against the rounded overall mean of their partition.

    ``per_group`` has ``_sum``, ``_n`` and ``hospitals_reporting`` per group; the
    overall mean is over all facts of the partition, groups dropped by the size
    threshold included.
    """
    whole = Window.partitionBy(*partition) if partition else Window.partitionBy()
    with_overall = per_group.select(
        "*",
        F.try_divide(F.sum("_sum").over(whole), F.sum("_n").over(whole)).alias("_overall"),
    ).where(F.col("hospitals_reporting") >= min_entities)
    avg = round_half_up(F.try_divide(F.col("_sum"), F.col("_n")), 2)
    nat = round_half_up(F.col("_overall"), 2)
    shaped = with_overall.select(
        *partition,
        "state",
        avg.alias("avg_value"),
        "hospitals_reporting",
        nat.alias("national_avg"),
    ).withColumn("diff_vs_national", round_half_up(F.col("avg_value") - F.col("national_avg"), 2))
    order = Window.partitionBy(*partition).orderBy(F.col("avg_value").desc()) if partition else \
        Window.orderBy(F.col("avg_value").desc())
    return shaped.withColumn("rank", F.rank().over(order))


def state_ranking_vs_national(model, measure: str = STATE_RANKING_MEASURE, min_entities: int = 5) -> DataFrame:
    """States ranked by mean value of one measure, with the national mean and the difference."""
    facts = _reported(model.facts_for([measure])).select("facility_id", "value")
    joined = facts.join(_states(model), "facility_id")
    per_state = joined.groupBy("state").agg(
        F.sum("value").alias("_sum"),
        F.count("value").alias("_n"),
        F.count_distinct("facility_id").alias("hospitals_reporting"),
    )
    ranked = _ranking_frame(per_state, [], min_entities)
    return ranked.select(
        "state",
        F.col("avg_value").alias("avg_mortality_rate"),
        "hospitals_reporting",
        "national_avg",
        "diff_vs_national",
        F.col("rank").alias("worst_to_best_rank"),
    ).orderBy(F.col("avg_mortality_rate").desc(), F.col("state").asc_nulls_first())


def all_measures_state_ranking(model, min_entities: int = 5) -> DataFrame:
    """The state ranking of :func:`state_ranking_vs_national` for every measure in one pass."""
    # The catalog lists every measure that a fact can have, so there is no need to look it up.
    reported = model.key_sums(_states(model)).where("measure_id is not null and value_count > 0")
    per_group = reported.groupBy("measure_id", "state").agg(
        F.sum("value_sum").alias("_sum"),
        F.sum("value_count").alias("_n"),
        F.count(F.lit(1)).alias("hospitals_reporting"),
    )
    ranked = _ranking_frame(per_group, ["measure_id"], min_entities)
    return ranked.select("measure_id", "state", "avg_value", "hospitals_reporting", "national_avg", "diff_vs_national",
                         F.col("rank").cast("int").alias("rank"))


def _pair_values(facts: DataFrame, measures: dict[str, str]) -> DataFrame:
    """One row per facility with one column per measure (alias -> ID).

    Facts without a facility ID are left out: they cannot be paired with each other.
    """
    return facts.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        *[F.max(F.when(F.col("measure_id") == mid, F.col("value"))).alias(alias) for alias, mid in measures.items()]
    )


def then_vs_now_change(model, old_measure: str = THEN_MEASURE, new_measure: str = NOW_MEASURE, k: int = 20) -> DataFrame:
    """Facilities with the largest signed increase from an old-era measure to its new-era counterpart."""
    old_year = model.measure_year(old_measure) or 2011
    new_year = model.measure_year(new_measure) or 2026
    old_col, new_col = f"mortality_rate_{old_year}", f"mortality_rate_{new_year}"
    if old_col == new_col:
        old_col, new_col = f"{old_col}_old", f"{new_col}_new"
    pairs = _pair_values(_reported(model.facts_for([old_measure, new_measure])), {"_old": old_measure, "_new": new_measure})
    both = pairs.where(F.col("_old").isNotNull() & F.col("_new").isNotNull())
    dims = model.hospital_dimension.select("facility_id", "hospital_name", "state")
    out = both.join(dims, "facility_id").select(
        "facility_id", "hospital_name", "state",
        F.col("_old").alias(old_col),
        F.col("_new").alias(new_col),
        round_half_up(F.col("_new") - F.col("_old"), 2).alias("change_in_rate"),
    )
    return out.orderBy(F.col("change_in_rate").desc(), F.col("facility_id").asc()).limit(k)


def joint_worst_quartile(model, measure_a: str = WORST_MEASURE_A, measure_b: str = WORST_MEASURE_B, n: int = 4) -> DataFrame:
    """Facilities in the top position bucket of both measures, each bucketed over its own reporters."""
    facts = _reported(model.facts_for([measure_a, measure_b])).select("facility_id", "measure_id", "value")
    worst = position_buckets(facts, "measure_id", "value", "facility_id", n).where(F.col("bucket") == 1)
    pairs = _pair_values(worst, {"mrsa_sir": measure_a, "ami_mortality_rate": measure_b})
    both = pairs.where(F.col("mrsa_sir").isNotNull() & F.col("ami_mortality_rate").isNotNull())
    dims = model.hospital_dimension.select("facility_id", "hospital_name", "state")
    return both.join(dims, "facility_id").select(
        "facility_id", "hospital_name", "state", "mrsa_sir", "ami_mortality_rate"
    ).orderBy(F.col("mrsa_sir").desc(), F.col("facility_id").asc())


def ownership_outcome_pivot(model, topic: str = COHORT_TOPIC, selectors=COHORT_SELECTORS,
                            cohort: str = "hospital_ownership", min_entities: int = 20,
                            columns=COHORT_COLUMNS) -> DataFrame:
    """Mean of each selected measure per cohort, over facilities with any fact in the topic."""
    if len(selectors) != len(columns):
        raise ValueError("one output column name is needed per selector")
    facts = model.facts_in_topic(topic).select("facility_id", "measure_id", "value")
    # One row per facility first: its fact count and the sums of the selected measures.
    per_facility = facts.groupBy("facility_id").agg(
        *[F.sum(F.when(F.col("measure_id") == s, F.col("value"))).alias(f"_s{i}") for i, s in enumerate(selectors)],
        *[F.count(F.when(F.col("measure_id") == s, F.col("value"))).alias(f"_c{i}") for i, s in enumerate(selectors)],
    )
    dims = model.hospital_dimension.select("facility_id", F.col(cohort).alias("_cohort")).where(F.col("_cohort").isNotNull())
    grouped = per_facility.join(dims, "facility_id").groupBy("_cohort").agg(
        F.count_distinct("facility_id").alias("num_hospitals"),
        *[F.try_divide(F.sum(f"_s{i}"), F.sum(f"_c{i}")).alias(f"_m{i}") for i in range(len(selectors))],
    )
    return grouped.where(F.col("num_hospitals") >= min_entities).select(
        F.col("_cohort").alias(cohort),
        "num_hospitals",
        *[round_half_up(F.col(f"_m{i}"), 2).alias(name) for i, name in enumerate(columns)],
    ).orderBy(F.col(columns[0]).desc_nulls_last(), F.col(cohort).asc())


def pct_missing(missing, total):
    """100 * missing / total, rounded half away from zero to one place."""
    return round_half_up(F.try_divide(F.lit(100.0) * missing, total), 1)


def completeness_by_topic(model) -> DataFrame:
    """Share of fact rows without a value, per topic and year; the denominator is the rows present."""
    facts = model.facts(with_topic=True).where(F.col("measure_id").isNotNull())
    agg = facts.groupBy("topic", "file_year").agg(
        F.count(F.lit(1)).alias("total_cells"),
        F.count("value").alias("reported"),
    )
    return agg.select(
        "topic", "file_year", "total_cells", "reported",
        (F.col("total_cells") - F.col("reported")).alias("missing"),
        pct_missing(F.col("total_cells") - F.col("reported"), F.col("total_cells")).alias("pct_missing"),
    ).orderBy(F.col("pct_missing").desc(), "topic", "file_year")


def state_topic_completeness(model) -> DataFrame:
    """Completeness per state and topic."""
    facts = model.facts(with_topic=True).where(F.col("measure_id").isNotNull()).select("facility_id", "topic", "value")
    per_facility = facts.groupBy("facility_id", "topic").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("value").alias("_reported")
    )
    agg = per_facility.join(_states(model), "facility_id").groupBy("state", "topic").agg(
        F.sum("_rows").alias("total_cells"), F.sum("_reported").alias("_reported")
    )
    missing = F.col("total_cells") - F.col("_reported")
    return agg.select("state", "topic", "total_cells", missing.alias("missing"),
                      pct_missing(missing, F.col("total_cells")).alias("pct_missing"))


def penalty_vs_infections(model, measures=PENALTY_MEASURES, columns=PENALTY_COLUMNS) -> DataFrame:
    """Mean infection ratios by payment-reduction flag, over flagged facilities with any fact."""
    facts = model.facts().select("facility_id", "measure_id", "value")
    per_facility = facts.groupBy("facility_id").agg(
        *[F.sum(F.when(F.col("measure_id") == m, F.col("value"))).alias(f"_s{i}") for i, m in enumerate(measures)],
        *[F.count(F.when(F.col("measure_id") == m, F.col("value"))).alias(f"_c{i}") for i, m in enumerate(measures)],
    )
    flags = model.payment_reduction_flags.where(F.col("payment_reduction").isNotNull()).select("facility_id", "payment_reduction")
    grouped = flags.join(per_facility, "facility_id").groupBy("payment_reduction").agg(
        F.count_distinct("facility_id").alias("num_hospitals"),
        *[F.try_divide(F.sum(f"_s{i}"), F.sum(f"_c{i}")).alias(f"_m{i}") for i in range(len(measures))],
    )
    return grouped.select(
        "payment_reduction", "num_hospitals",
        *[round_half_up(F.col(f"_m{i}"), 3).alias(name) for i, name in enumerate(columns)],
    )


def name_conflict_audit(model) -> DataFrame:
    """Facilities whose 2026 extracts disagree on the name."""
    return model.hospital_dimension.where(F.col("has_name_conflict_2026") == 1).select(
        "facility_id", "hospital_name", "state", "has_name_conflict_2026"
    )


def facility_topic_coverage(model, year: int = COVERAGE_YEAR) -> DataFrame:
    """Per facility, the number of topics of one year in which it reports at least one value."""
    facts = _reported(model.facts_in_year(year, with_topic=True)).where(F.col("measure_id").isNotNull())
    return facts.groupBy("facility_id").agg(F.count_distinct("topic").alias("topics_with_data"))


def topic_coverage_by_state(model, year: int = COVERAGE_YEAR, min_entities: int = 10, k: int = 15) -> DataFrame:
    """States whose facilities report in the most topics of one year."""
    per_facility = facility_topic_coverage(model, year)
    agg = per_facility.join(_states(model), "facility_id").groupBy("state").agg(
        F.avg("topics_with_data").alias("_avg"),
        F.count(F.lit(1)).alias("num_hospitals"),
    )
    return agg.where(F.col("num_hospitals") >= min_entities).select(
        "state", round_half_up(F.col("_avg"), 2).alias("avg_topics_reported"), "num_hospitals"
    ).orderBy(F.col("avg_topics_reported").desc(), F.col("state").asc_nulls_first()).limit(k)


def state_measure_means(model) -> DataFrame:
    """Per state and measure: fact rows, reporting facilities and the unrounded mean.

    A facility has one row of sums for each measure, so its rows are counted; only those
    without a measure can be several and are counted by facility.
    """
    reports, unnamed = F.col("value_count") > 0, F.col("measure_id").isNull()
    agg = model.key_sums(_states(model)).groupBy("state", "measure_id").agg(
        F.sum("fact_rows").alias("fact_rows"),
        (F.count_if(reports & ~unnamed) + F.count_distinct(F.when(reports & unnamed, F.col("facility_id")))).alias("reporting_facilities"),
        F.try_divide(F.sum("value_sum"), F.sum("value_count")).alias("avg_value"),
    )
    return agg.select("state", "measure_id", "fact_rows", "reporting_facilities", "avg_value")


def facility_reporting_rate(model) -> DataFrame:
    """Per facility: fact rows, rows with a value and the share."""
    agg = model.facts().groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count("value").alias("reported")
    )
    return agg.select("facility_id", "fact_rows", "reported",
                      F.try_divide(F.col("reported"), F.col("fact_rows")).cast("double").alias("reporting_share"))


def measure_value_summary(model) -> DataFrame:
    """Per catalog measure: fact rows, reported values and their range and mean."""
    agg = model.facts().groupBy("measure_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("value").alias("_rep"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("avg_value"),
    )
    cat = model.measure_catalog.select("measure_id", "topic")
    return cat.join(agg, "measure_id", "left").select(
        "measure_id", "topic",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.col("_rep"), F.lit(0)).cast("long").alias("reported"),
        "min_value", "max_value", "avg_value",
    )


def penalty_flag_by_state(model) -> DataFrame:
    """Distinct facilities per state and payment-reduction flag value, nulls as their own groups."""
    flags = model.payment_reduction_flags.select("facility_id", "payment_reduction")
    return flags.join(_states(model), "facility_id").groupBy("state", "payment_reduction").agg(
        F.count_distinct("facility_id").alias("facilities")
    )


def facility_measure_pivot(model, measures=PIVOT_MEASURES) -> DataFrame:
    """One row per facility with a value column per listed measure, named after the measure code."""
    names = {m: m.split("__", 1)[-1].lower() for m in measures}
    facts = model.facts_for(list(measures)).select("facility_id", "measure_id", "value")
    wide = _pair_values(facts, {names[m]: m for m in measures})
    dims = model.hospital_dimension.select("facility_id", "hospital_name", "state")
    return wide.join(dims, "facility_id", "left").select(
        "facility_id", "hospital_name", "state", *[names[m] for m in measures]
    )


def era_change_by_condition(model, conditions=ERA_CONDITIONS) -> DataFrame:
    """Then-versus-now change for every facility and condition pair, without a limit."""
    ids = [m for _, old, new in conditions for m in (old, new)]
    facts = _reported(model.facts_for(ids)).select("facility_id", "measure_id", "value")
    aliases = {}
    for i, (_, old, new) in enumerate(conditions):
        aliases[f"_o{i}"] = old
        aliases[f"_n{i}"] = new
    wide = _pair_values(facts, aliases)
    rows = F.array(*[
        F.struct(F.lit(name).alias("condition"), F.col(f"_o{i}").alias("value_2011"), F.col(f"_n{i}").alias("value_2026"))
        for i, (name, _, _) in enumerate(conditions)
    ])
    long = wide.select("facility_id", F.inline(rows))
    return long.where(F.col("value_2011").isNotNull() & F.col("value_2026").isNotNull()).select(
        "facility_id", "condition", "value_2011", "value_2026",
        round_half_up(F.col("value_2026") - F.col("value_2011"), 2).alias("change"),
    )


def measure_value_buckets(model, n: int = 4) -> DataFrame:
    """Every reported value with its position and NTILE(n) bucket within its measure."""
    facts = _reported(model.facts()).select("facility_id", "measure_id", "value")
    return position_buckets(facts, "measure_id", "value", "facility_id", n).select(
        "facility_id", "measure_id", "value", "position", "bucket"
    )


def approx_measure_quartile_cuts(model, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every measure; rank error about 1/accuracy of the measure's values."""
    facts = _reported(model.facts())
    agg = facts.groupBy("measure_id").agg(
        F.count("value").alias("reported"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select("measure_id", "reported", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def approx_reporting_facilities(model, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting facilities per topic (HyperLogLog++), with exact fact rows."""
    facts = model.facts(with_topic=True).where(F.col("measure_id").isNotNull())
    agg = facts.groupBy("topic").agg(
        F.approx_count_distinct(F.when(F.col("value").isNotNull(), F.col("facility_id")), rsd).alias("_approx"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("value").alias("_reported"),
    )
    return agg.where(F.col("_reported") > 0).select(
        "topic", F.col("_approx").cast("double").alias("approx_facilities"), "fact_rows"
    )


def state_era_change(model, conditions=ERA_CONDITIONS) -> DataFrame:
    """Per state and condition: facilities reporting both eras and their mean change, rounded to 2 places."""
    changes = era_change_by_condition(model, conditions).select("facility_id", "condition", "change")
    agg = changes.join(_states(model), "facility_id").groupBy("state", "condition").agg(
        F.count(F.lit(1)).alias("facilities"), F.avg("change").alias("_avg"))
    return agg.select("state", "condition", "facilities", round_half_up(F.col("_avg"), 2).alias("avg_change"))


def measure_top_facilities(model, k: int = 10) -> DataFrame:
    """Per measure, the k facilities with the highest values, ties broken by facility_id.

    Facilities are dealt into groups. At least k facilities reach the k-th highest of the groups'
    maxima, so only facts that reach it too are freed of copies and sorted. ``row_number() <= k``
    then lets Spark keep only k rows per measure in each task before the shuffle.
    """
    facts = _reported(model.fact_lines()).where(F.col("facility_id").isNotNull())
    origin = [c for c in ("topic", "line_no") if c in facts.columns]
    maxima = facts.groupBy("measure_id", F.pmod(F.hash("facility_id"), F.lit(32 * k)).alias("group")).agg(F.max("value").alias("least"))
    nth = F.row_number().over(Window.partitionBy("measure_id").orderBy(F.col("least").desc()))
    least = maxima.withColumn("nth", nth).where(F.col("nth") == k).select(F.col("measure_id").alias("of"), "least")
    high = facts.join(F.broadcast(least), F.col("measure_id").eqNullSafe(F.col("of")), "left").where("least is null or value >= least")
    facts = high.select("measure_id", "facility_id", "value", *origin)
    facts = facts.distinct() if origin else facts
    order = Window.partitionBy("measure_id").orderBy(F.col("value").desc(), F.col("facility_id").asc())
    top = facts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("measure_id", F.col("rank").cast("int").alias("rank"), "facility_id", "value")


def facility_measure_percentile(model) -> DataFrame:
    """Every reported value with the share of its measure's other values that are greater.

    The highest value has 0 and a single lowest one 1; equal values share a rank. Ranks
    come from distributed positions: a value's rank is the first position it occurs at.
    """
    facts = _reported(model.facts()).select("facility_id", "measure_id", "value")
    ranked = ranked_positions(facts, "measure_id", "value", "facility_id")
    first = ranked.groupBy(F.col("measure_id").alias("_m"), F.col("value").alias("_v")).agg(F.min("position").alias("_first"))
    joined = ranked.join(first, F.col("measure_id").eqNullSafe(F.col("_m")) & (F.col("value") == F.col("_v")))
    share = F.try_divide((F.col("_first") - 1).cast("double"), F.col("group_rows") - 1)
    return joined.select("facility_id", "measure_id", "value", F.coalesce(share, F.lit(0.0)).alias("percentile_rank"))


def pooled_infection_ratios(model, infections=INFECTIONS) -> DataFrame:
    """Observed over predicted cases per kind of infection, pooled over each state and over the nation.

    A mean of facility ratios gives a small facility the weight of a large one; pooled
    ratios don't. A facility counts where it reports both numbers.
    """
    ids = {f"{part}_{k}": f"HAIS__{k}_{suffix}" for k in infections
           for part, suffix in (("observed", "NUMERATOR"), ("predicted", "ELIGCASES"))}
    wide = _pair_values(model.facts_for(list(ids.values())), ids)
    kinds = F.array(*[F.struct(F.lit(k).alias("infection"), F.col(f"observed_{k}").alias("observed"),
                               F.col(f"predicted_{k}").alias("predicted")) for k in infections])
    both = wide.select("facility_id", F.inline(kinds)).where("observed is not null and predicted is not null")
    known = both.join(_states(model), "facility_id", "left")
    sums = known.groupingSets([["infection", "state"], ["infection"]], "infection", "state").agg(
        F.when(F.grouping("state") == 1, "nation").otherwise("state").alias("level"), F.count("*").alias("facilities"),
        F.sum("observed").alias("observed"), F.sum("predicted").alias("predicted"))
    return sums.select("infection", "level", "state", "facilities", "observed", "predicted",
                       F.try_divide("observed", "predicted").alias("ratio"))


def attribute_effects(model, attributes=ATTRIBUTES, name_pattern: str = "%") -> DataFrame:
    """How much of each measure's variance lies between the groups of each facility attribute.

    ``adjusted_share`` takes out what many small groups explain by chance. Measures are
    chosen by a LIKE pattern on their name. Facts are reduced to one row per attribute
    value and measure before anything is compared, so the windows see only those rows.
    """
    facts = _reported(model.facts()).where("facility_id is not null and measure_id is not null").select("facility_id", "measure_id", "value")
    if name_pattern != "%":
        chosen = model.measure_catalog.where(ilike_ascii(F.col("measure_name"), name_pattern))
        facts = facts.join(chosen.select("measure_id"), "measure_id", "left_semi")
    groups = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group")) for a in attributes])
    dims = model.hospital_dimension.select("facility_id", *dict.fromkeys(attributes))
    per_group = (facts.join(dims, "facility_id").select("measure_id", "value", F.inline(groups)).where("group is not null")
                 .groupBy("attribute", "measure_id", "group")
                 .agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"),
                      F.min("value").alias("least"), F.max("value").alias("most")))
    whole = Window.partitionBy("attribute", "measure_id")
    centred = per_group.withColumn("off", F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole))
    found = centred.groupBy("attribute", "measure_id").agg(
        F.count("*").alias("groups"), F.sum("n").alias("facilities"), F.sum(F.col("n") * F.col("off") ** 2).alias("between"),
        F.sum(F.col("n") * F.col("variance")).alias("within"), (F.min("least") < F.max("most")).alias("varies")).where("groups > 1")
    share = F.when(F.col("varies"), F.try_divide(F.col("between"), F.col("between") + F.col("within")))
    f, g = F.col("facilities"), F.col("groups")
    return found.withColumn("share", share).select(
        "attribute", "measure_id", "groups", "facilities", F.round("share", 6).alias("explained_share"),
        F.round(1 - F.try_divide((1 - F.col("share")) * (f - 1), f - g), 6).alias("adjusted_share"))


def _medians(facts: DataFrame, name: str) -> DataFrame:
    """``(measure_id, <name>)``: the middle value of each measure, or the mean of the two middle ones.

    Positions come from the distributed sort of :func:`ranked_positions`, so a measure that
    holds a large share of the facts is spread over many tasks.
    """
    middle = F.floor((F.col("group_rows") + 1) / 2)
    ranked = ranked_positions(facts, "measure_id", "value", "facility_id")
    found = ranked.where(F.col("position").isin(middle, F.floor(F.col("group_rows") / 2) + 1)).groupBy("measure_id").agg(F.avg("value").alias(name))
    return stored(found, name)  # one row per measure, which joins without moving the facts


def measure_outliers(model, limit: float = 2.5) -> DataFrame:
    """Facts that lie more than ``limit`` spreads from their measure's median, with both.

    The spread is the median distance from the median, which outliers don't move. Where it is 0,
    every other value than the median is listed, without a deviation.
    """
    facts = _reported(model.facts()).where("facility_id is not null and measure_id is not null").select("facility_id", "measure_id", "value")
    facts = stored(facts, "reported-facts")
    centred = facts.join(_medians(facts, "median"), "measure_id")
    distances = centred.select("facility_id", "measure_id", F.abs(F.col("value") - F.col("median")).alias("value"))
    deviation = round_half_up(F.try_divide(F.col("value") - F.col("median"), "spread"), 6)
    found = centred.join(_medians(distances, "spread"), "measure_id").withColumn("deviation", deviation)
    far = F.when(F.col("spread") == 0, F.col("value") != F.col("median")).otherwise(F.abs("deviation") > limit)
    return found.where(far).select("facility_id", "measure_id", "value", "median", "spread", "deviation")


def successor_candidates(model) -> DataFrame:
    """For each facility that only 2011 has, the 2026-only facility of its state with the most similar name, if any.

    It may have gone on under that new ID, which a merge by ID can't see.
    """
    old, new = F.col("in_2011_data") == 1, F.col("in_2026_data") == 1
    side = F.when(old & ~new, 0).when(new & ~old, 1).otherwise(2)
    names = (model.hospital_dimension.where("facility_id is not null and hospital_name is not null and state is not null")
             .select(F.col("facility_id").alias("id"), F.col("hospital_name").alias("name"), F.col("state").alias("block"), side.alias("side")))
    return best_matches(names).toDF("facility_id", "hospital_name", "successor_id", "successor_name", "similarity")


def state_ranking_intervals(model, measure: str = STATE_RANKING_MEASURE, min_entities: int = 5, redraws: int = 2000) -> DataFrame:
    """The state ranking with the range that holds the middle 90% of each state's ranks, had other facilities been drawn.

    Every redraw takes as many facts of each state as it has, with replacement, and ranks the new means.
    """
    ranking = state_ranking_vs_national(model, measure, min_entities).select("state", "hospitals_reporting", "worst_to_best_rank")
    kept = ranking.select(F.col("state").alias("kept"))
    facts = _reported(model.facts_for([measure])).select("facility_id", "value").join(_states(model), "facility_id")
    facts = facts.join(kept, F.col("state").eqNullSafe(F.col("kept")), "left_semi")
    means = redrawn_sums(facts, "state", "value", "facility_id", redraws).withColumn("mean", round_half_up(F.col("total") / F.col("n"), 2))
    ranks = means.withColumn("rank", F.rank().over(Window.partitionBy("redraw").orderBy(F.col("mean").desc())))
    ends = ranks.groupBy(F.col("state").alias("of")).agg(*[
        F.expr(f"percentile_disc({share}) within group (order by rank)").cast("int").alias(name) for name, share in (("rank_low", 0.05), ("rank_high", 0.95))])
    return (ranking.join(ends, F.col("state").eqNullSafe(F.col("of")))
            .select("state", "hospitals_reporting", F.col("worst_to_best_rank").cast("int").alias("worst_to_best_rank"), "rank_low", "rank_high"))


def matched_penalty_pairs(model, measures=PENALTY_MEASURES) -> DataFrame:
    """Each penalised facility beside the unpenalised one of its type that is nearest in size, per measure.

    Size is the number of discharges over all conditions. Of equally near facilities the one with the smallest ID is
    taken, and one may serve several pairs. Where a key is repeated, the greatest value counts, and a facility with both
    flags is penalised.
    """
    discharges = _reported(model.facts_in_topic(DISCHARGES_TOPIC)).where(F.endswith("measure_id", F.lit(DISCHARGES_SUFFIX)))
    sizes = discharges.groupBy("facility_id").agg(F.sum("value").alias("size"))
    flags = (model.payment_reduction_flags.where(F.col("payment_reduction").isin("Yes", "No"))
             .groupBy("facility_id").agg((F.max("payment_reduction") == "No").alias("unpenalised")))
    types = model.hospital_dimension.where("hospital_type is not null").select("facility_id", "hospital_type")
    values = _reported(model.facts_for(measures)).groupBy("facility_id", "measure_id").agg(F.max("value").alias("value"))
    rows = values.join(sizes.join(flags, "facility_id").join(types, "facility_id"), "facility_id")
    groups = ["measure_id", "hospital_type"]
    nearest = nearest_partners(rows, groups, "size", "facility_id", "unpenalised")
    partners = rows.where("unpenalised").select("measure_id", F.col("facility_id").alias("partner"), F.col("value").alias("partner_value"))
    return (rows.where("not unpenalised").join(nearest, [*groups, "size"]).join(partners, ["measure_id", "partner"])
            .select(*groups, "facility_id", "size", "value", F.col("partner").alias("partner_id"), F.col("partner_position").alias("partner_size"), "partner_value"))


def matched_penalty_comparison(pairs: DataFrame) -> DataFrame:
    """Mean infection ratios of both sides of :func:`matched_penalty_pairs`, per measure."""
    return pairs.groupBy("measure_id").agg(F.count("*").alias("pairs"), round_half_up(F.avg("value"), 3).alias("avg_penalised"),
                                           round_half_up(F.avg("partner_value"), 3).alias("avg_matched"))


def facility_star_ratings(model, groups=RATED_MEASURES, stars: int = 5) -> DataFrame:
    """Every facility that reports in all ``groups`` of measures, with one to five stars for their mean standard score.

    Higher values are worse. Stars are drawn where the scores themselves fall apart: the squared distances from each
    star's mean score are within 1% of the least possible sum.
    """
    checkpoint_root(model.spark)
    ids = [m for measures in groups.values() for m in measures]
    facts = _reported(model.facts_for(ids)).where("facility_id is not null").select("facility_id", "measure_id", "value")
    # A sum in another order may give equal values a spread just above 0, so their range decides.
    usual = facts.groupBy("measure_id").agg(
        F.avg("value").alias("mean"), F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias("spread"))
    standard = F.when(F.col("spread").isNull(), 0.0).otherwise((F.col("value") - F.col("mean")) / F.col("spread"))
    # One row for each of the given measures, however many facts there are.
    scored = (facts.join(F.broadcast(usual), "measure_id").withColumn("standard", standard).groupBy("facility_id")
              .agg(*[F.avg(F.when(F.col("measure_id").isin(*measures), F.col("standard"))).alias(g) for g, measures in groups.items()])
              .dropna(subset=list(groups)))
    mean = sum((F.col(g) for g in groups), F.lit(0.0)) / len(groups)
    scored = scored.withColumn("score", round_half_up(mean, 6)).checkpoint(eager=True)
    worse = [(F.col("score") >= cut).cast("int") for cut in least_squares_cuts(scored, "score", stars)]
    return scored.withColumn("stars", (F.lit(stars) - sum(worse, F.lit(0))).cast("int"))


#: Analyses that are answered from every published model.
STANDARD_ANALYSES = {
    "state_ranking_vs_national": state_ranking_vs_national,
    "then_vs_now_change": then_vs_now_change,
    "joint_worst_quartile": joint_worst_quartile,
    "ownership_outcome_pivot": ownership_outcome_pivot,
    "completeness_by_topic": completeness_by_topic,
    "penalty_vs_infections": penalty_vs_infections,
    "name_conflict_audit": name_conflict_audit,
    "topic_coverage_by_state": topic_coverage_by_state,
}
