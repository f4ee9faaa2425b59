"""Resolve spelling variants of town names to a canonical name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    when,
)

from meterlink.functions.text import WHITE_SPACE_CLASS, null_if_empty, strip
from meterlink.operators.joins import skew_aware_join
from meterlink.operators.similarity import edit_distance_join
from meterlink.runtime import materialize

# A name is treated as a typo if a similar name in its postcode area is this many times as frequent.
DOMINANCE_RATIO = 3
# Postcodes that share this many leading digits form an area.
AREA_DIGITS = 4

_DISTRICT_SUFFIX_PATTERN = (
    r"(?s)(?:[ ,/-]+(?:OT|Ortsteil|Stadtteil)[ .]| *\((?:OT|Ortsteil) ).*"
)
_UMLAUT_REPLACEMENTS = {
    "ä": "ae",
    "ö": "oe",
    "ü": "ue",
    "ß": "ss",
    "\N{COMBINING DIAERESIS}": "e",
}
_TOWN_KEYS = ["area", "name_key"]


def _strip_district(spelling_col: str) -> Column:
    cleaned = regexp_replace(strip(spelling_col), f"[{WHITE_SPACE_CLASS}]+", " ")
    return coalesce(
        null_if_empty(regexp_replace(cleaned, f"(?i){_DISTRICT_SUFFIX_PATTERN}", "")),
        cleaned,
    )


def _normalise_name(name_col: str) -> Column:
    """Lowercase the name, transliterate umlauts and remove non-alphanumeric characters."""
    key = lower(name_col)
    for letter, replacement in _UMLAUT_REPLACEMENTS.items():
        key = replace(key, lit(letter), lit(replacement))
    return coalesce(null_if_empty(regexp_replace(key, r"[^\p{L}\p{N}]+", "")), key)


def _postcode_area(postcode_col: str) -> Column:
    """Extract the postcode area, or an empty string if the postcode is invalid.

    Accepts a country prefix or a missing leading zero.
    """
    digits = null_if_empty(
        regexp_extract(postcode_col, r"\A[^0-9]*([0-9]{4,5})[^0-9]*\z", 1)
    )
    return coalesce(substring(lpad(digits, 5, "0"), 1, AREA_DIGITS), lit(""))


def resolve_towns(mentions: DataFrame) -> DataFrame:
    """Map each distinct ``postcode`` and ``spelling`` pair to its canonical ``town`` name.

    Case, umlauts, punctuation and district suffixes are normalised by fixed rules. Typos are
    inferred from frequencies within a postcode area, since a typo in one region can be a real town
    in another. A spelling without a valid postcode maps to its most frequent town across all areas.
    ``rule`` records the correction applied: ``same``, ``spelling``, ``district`` or ``typo``.
    """
    spellings = (
        mentions.groupBy("postcode", "spelling")
        .agg(count("*").alias("mentions"))
        .filter(strip("spelling") != "")
        .withColumns(
            {"area": _postcode_area("postcode"), "name": _strip_district("spelling")}
        )
        .withColumn("name_key", _normalise_name("name"))
    )
    spellings = materialize(spellings, "spellings")
    names = materialize(_most_frequent_by_key(spellings, _TOWN_KEYS, "name"), "names")

    names_with_area = names.filter("area <> ''")
    towns = names_with_area.join(
        _find_typo_corrections(names_with_area), _TOWN_KEYS, "left"
    ).selectExpr(*_TOWN_KEYS, "mentions", "coalesce(meant, name) AS town")
    towns = materialize(towns, "towns")
    fallback_towns = _most_frequent_by_key(towns, ["name_key"], "town").drop("mentions")
    towns_without_area = (
        names.filter("area = ''")
        .join(fallback_towns, "name_key", "left")
        .selectExpr(*_TOWN_KEYS, "coalesce(town, name) AS town")
    )
    rule = (
        when(col("spelling") == col("town"), "same")
        .when(col("name_key") != _normalise_name("town"), "typo")
        .when(col("spelling").rlike(f"(?i){_DISTRICT_SUFFIX_PATTERN}"), "district")
        .otherwise("spelling")
    )
    return skew_aware_join(
        spellings, towns.drop("mentions").unionByName(towns_without_area), _TOWN_KEYS
    ).select("postcode", "spelling", "town", rule.alias("rule"), "mentions")


def with_canonical_towns(
    df: DataFrame, towns: DataFrame, postcode_col: str, spelling_col: str
) -> DataFrame:
    """Replace ``spelling_col`` with the canonical town name from :func:`resolve_towns`.

    The lookup is null-safe on postcode and preserves the row count. Spellings not found in
    ``towns`` are left unchanged.
    """
    join_key = struct(
        col(postcode_col).alias("postcode"), col(spelling_col).alias("spelling")
    )
    town_lookup = towns.selectExpr(
        "struct(postcode, spelling) AS _address", "town AS _town"
    )
    joined = skew_aware_join(
        df.withColumn("_address", join_key), town_lookup, "_address"
    )
    return joined.withColumn(spelling_col, coalesce("_town", spelling_col)).select(
        *df.columns
    )


def _most_frequent_by_key(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return the value with the most ``mentions`` for each key, and the key's total mentions."""
    return (
        df.groupBy(*keys, value_col)
        .agg(F.sum("mentions").alias("mentions"))
        .groupBy(*keys)
        .agg(
            F.max(struct("mentions", value_col))[value_col].alias(value_col),
            F.sum("mentions").alias("mentions"),
        )
    )


def _find_typo_corrections(names: DataFrame) -> DataFrame:
    """Map each rare name to the most similar dominant name in its area, returned as ``meant``."""
    probes = names.selectExpr(
        "area", "name_key AS probe", "mentions AS support", "name AS meant"
    )
    probes = probes.filter(col("support") >= DOMINANCE_RATIO)
    targets = names.selectExpr("area", "name_key AS target", "mentions")
    return (
        edit_distance_join(probes, targets, within=["area"])
        .join(probes, ["area", "probe"])
        .join(targets, ["area", "target"])
        # Require a minimum length, since unrelated short names can be only one or two edits apart.
        .filter(
            f"support >= {DOMINANCE_RATIO} * distance * mentions AND length(probe) >= 5 * distance"
        )
        .filter("distance > 0")
        .groupBy("area", col("target").alias("name_key"))
        .agg(expr("max(struct(-distance, support, meant)).meant AS meant"))
    )
