"""Reports on complaint and diagnosis coding patterns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.functions.numbers import safe_divide
from wardline.functions.text import all_of, any_of
from wardline.operators.grouping import aggregate, with_group_aggregates
from wardline.operators.joins import skew_safe_join
from wardline.operators.selectors import FactSelector, coded
from wardline.sources.scratch import materialize


def compute_diagnosis_agreement(facts: DataFrame) -> DataFrame:
    """Compare each encounter's primary emergency diagnosis with its billed main diagnosis."""
    is_ed_primary = replace(
        codes.EMERGENCY_DIAGNOSIS, modifier=codes.PRIMARY_DIAGNOSIS
    ).condition
    type_selector = replace(codes.BILLED_DIAGNOSIS, modifier="diagType")
    is_billed_main = all_of([type_selector.condition, "tval_char = 'HD'"])
    primary_diagnoses = facts.filter(any_of([is_ed_primary, is_billed_main])).filter(
        f"{codes.ICD_CODE} <> ''"
    )
    code_pairs = aggregate(
        primary_diagnoses,
        ["encounter_num"],
        ed_code=f"min({codes.ICD_CODE}) FILTER (WHERE {is_ed_primary})",
        inpatient_code=f"min({codes.ICD_CODE}) FILTER (WHERE {is_billed_main})",
    ).dropna()
    return code_pairs.selectExpr(
        "*",
        """CASE WHEN ed_code = inpatient_code THEN 'same'
                WHEN left(ed_code, 3) = left(inpatient_code, 3) THEN 'category'
                ELSE 'different' END AS agreement""",
    )


def rank_diagnoses_by_complaint(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent diagnosis categories for each presenting complaint.

    Complaints and categories are deduplicated before the join, so its fan-out per encounter is
    bounded by the sizes of the two code lists, regardless of the number of facts.
    """
    complaint_selector = coded(
        "CEDIS:%", "CEDIS30:%", provider=codes.EMERGENCY_PROVIDER
    )
    complaints = (
        facts.filter(complaint_selector.condition)
        .selectExpr(
            "encounter_num",
            "substr(concept_cd, instr(concept_cd, ':') + 1) AS complaint",
        )
        .distinct()
    )
    categories = _get_diagnosis_categories(facts, codes.EMERGENCY_DIAGNOSIS)
    pair_counts = aggregate(
        skew_safe_join(categories, complaints, ["encounter_num"], "inner"),
        ["complaint", "category"],
        encounters="count(1)",
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY complaint ORDER BY encounters DESC, category)"
    )
    top_categories = pair_counts.selectExpr("*", f"{rank_sql} AS place").filter(
        f"place <= {top_n:d}"
    )
    totals = aggregate(complaints, ["complaint"], total="count(1)")
    return skew_safe_join(top_categories, totals, ["complaint"]).selectExpr(
        "complaint",
        "place",
        "category",
        "encounters",
        f"{safe_divide('encounters', 'total')} AS share",
    )


def find_diagnosis_pairs(facts: DataFrame, min_encounters: int = 3) -> DataFrame:
    """Find frequent pairs of billed diagnosis categories and compute their lift.

    Two pruning steps keep the self-join small without changing the result. First, infrequent
    categories are dropped, since they cannot be in a frequent pair. Second, each category is
    excluded from the self-join in its ``min_encounters - 1`` encounters with the most categories,
    typically catch-all records. A frequent pair is still generated by the smallest encounter that
    contains it, and the excluded encounters are then looked up for candidate pairs only.
    """
    billed = materialize(
        _get_diagnosis_categories(facts, codes.BILLED_DIAGNOSIS), "categories"
    )
    frequent = materialize(
        _find_frequent_categories(billed, min_encounters), "frequent"
    )
    flagged = skew_safe_join(billed, frequent, ["category"], "inner").selectExpr(
        "encounter_num",
        "category",
        "array_contains(spared, encounter_num) AS is_spared",
    )
    pruned = flagged.filter("NOT is_spared")
    left, right = (
        pruned.selectExpr("encounter_num", f"category AS category_{s}") for s in "ab"
    )
    candidates = aggregate(
        skew_safe_join(left, right, ["encounter_num"], "inner").filter(
            "category_a < category_b"
        ),
        ["category_a", "category_b"],
        usual="count(1)",
    )
    for side in "ab":
        renamed = frequent.toDF(*(f"{column}_{side}" for column in frequent.columns))
        candidates = skew_safe_join(candidates, renamed, [f"category_{side}"], "inner")

    # An encounter excluded for one category still counts if it also contains the other.
    lookup_keys_sql = """concat(
        transform(spared_a, e -> (e AS encounter_num, category_b AS category)),
        transform(array_except(spared_b, spared_a),
                  e -> (e AS encounter_num, category_a AS category)))"""
    lookup_results = skew_safe_join(
        candidates.selectExpr("*", f"inline_outer({lookup_keys_sql})"),
        billed.selectExpr("*", "true AS found"),
        ["encounter_num", "category"],
    )
    group_keys = ["category_a", "category_b", "encounters_a", "encounters_b"]
    total_encounters = billed.selectExpr("count(DISTINCT encounter_num)").scalar()
    return (
        aggregate(lookup_results, group_keys, encounters="max(usual) + count(found)")
        .filter(f"encounters >= {min_encounters:d}")
        .withColumn("population", total_encounters)
        .selectExpr(
            "category_a",
            "category_b",
            "encounters",
            "double(encounters) * population / (double(encounters_a) * encounters_b) AS lift",
        )
    )


def _find_frequent_categories(billed: DataFrame, min_encounters: int) -> DataFrame:
    """Return the categories that occur in at least ``min_encounters`` encounters.

    ``spared`` lists each category's largest encounters, which are excluded from the self-join.
    """
    # Spark applies the rank limit before the shuffle, so a hot category does not cause skew.
    rank_sql = (
        "row_number() OVER (PARTITION BY category ORDER BY width DESC, encounter_num)"
    )
    largest_encounters = (
        with_group_aggregates(billed, ["encounter_num"], width="count(1)")
        .selectExpr("*", f"{rank_sql} AS place")
        .filter(f"place < {min_encounters:d}")
    )
    excluded = aggregate(
        largest_encounters, ["category"], spared="collect_list(encounter_num)"
    )
    return (
        aggregate(billed, ["category"], encounters="count(1)")
        .filter(f"encounters >= {min_encounters:d}")
        .join(excluded, "category", "left")
        .selectExpr("category", "encounters", "nvl(spared, array()) AS spared")
    )


def _get_diagnosis_categories(facts: DataFrame, selector: FactSelector) -> DataFrame:
    """Return each encounter's distinct three-character diagnosis categories."""
    return (
        facts.filter(selector.condition)
        .selectExpr("encounter_num", f"{codes.ICD_CATEGORY} AS category")
        .filter("category <> ''")
        .distinct()
    )
