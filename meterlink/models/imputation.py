"""Impute the gross capacity of solar units from their net and inverter power."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, exp, lit, median

from meterlink.functions.values import parse_number
from meterlink.models.training import is_held_out
from meterlink.runtime import materialize

# Minimum number of training examples for a group to use its own ratio.
MIN_EXAMPLES = 25

_GROUP_KEYS = ["evidence", "size_class"]


def impute_capacity(solar_units: DataFrame) -> DataFrame:
    """Predict each unit's gross kW without using its reported value, ``known_kw``, as a feature.

    The prediction is the unit's net power (or inverter power, if missing) times the median ratio of
    gross to that power in its ``evidence`` and ``size_class`` group. Medians are robust to values
    entered in watts by mistake. Sparse groups fall back to the ratio for all units with the same
    ``evidence``, and then to the global median gross power.
    """
    net_col = "nettonennleistung_raw"
    inverter_col = "zugeordnetewirkleistungwechselrichter_raw"
    power_exprs = [
        f"double(if({c} > 0, {c}, NULL)) AS {c}" for c in ("kw", "net", "inverter")
    ]
    units = (
        solar_units.withColumns(
            {"net": parse_number(net_col), "inverter": parse_number(inverter_col)}
        )
        .selectExpr("unit_id", *power_exprs)
        .withColumns(
            {"held_out": is_held_out("unit_id"), "base": coalesce("net", "inverter")}
        )
        .selectExpr(
            "unit_id",
            "kw AS known_kw",
            "held_out",
            "base",
            """CASE WHEN net < inverter THEN 'below inverter' WHEN net >= inverter THEN 'capped'
                    WHEN base > 0 THEN 'one value' ELSE 'none' END AS evidence""",
            "coalesce(floor(log2(base)), 0) AS size_class",
        )
    )
    units = materialize(units, "units")

    # Round the logarithms to limit the number of distinct values the exact median must track.
    train_df = units.filter("known_kw IS NOT NULL AND NOT held_out").selectExpr(
        *_GROUP_KEYS,
        "round(ln(known_kw / base), 3) AS log_ratio",
        "round(ln(known_kw), 2) AS log_kw",
    )
    medians = train_df.rollup(*_GROUP_KEYS).agg(
        count("*").alias("examples"),
        exp(median("log_ratio")).alias("ratio"),
        exp(median("log_kw")).alias("typical_kw"),
    )
    medians = materialize(medians, "medians")
    (global_median_kw,) = medians.filter("evidence IS NULL").select(
        "typical_kw"
    ).first() or (None,)
    group_ratios = medians.filter(col("examples") >= MIN_EXAMPLES).select(
        *_GROUP_KEYS, "ratio"
    )
    fallback_ratios = medians.filter("size_class IS NULL").selectExpr(
        "evidence", "ratio AS broad_ratio"
    )
    estimate = col("base") * coalesce("ratio", "broad_ratio")
    return (
        # Both tables are safe to broadcast: four evidence types and fewer than 80 log2 size classes.
        units.join(broadcast(group_ratios), _GROUP_KEYS, "left")
        .join(broadcast(fallback_ratios), "evidence", "left")
        .withColumn("predicted_kw", coalesce(estimate, lit(global_median_kw)))
        .select("unit_id", "known_kw", "held_out", "predicted_kw")
    )
