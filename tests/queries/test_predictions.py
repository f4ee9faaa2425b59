"""Models return a prediction for every row of any input and are accurate on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from meterlink.models.meter_link import link_codes
from meterlink.models.towns import resolve_towns, with_canonical_towns
from meterlink.models.training import is_held_out
from meterlink.queries import predictions
from meterlink.queries.customers import address_agreement
from meterlink.queries.statements import with_shared_definitions
from meterlink.registry import Registry
from meterlink.sources.tables import table_path
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.frames import make_df


@pytest.fixture(scope="module", params=["large", "messy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def held_out(column):
    return f"sha256({column})[1] IN ('0', '1', '2', '3') AS held_out"


def test_meter_links(spark, folder, large):
    links = predictions.learned_meter_link(spark, folder)
    codes_sql = with_shared_definitions(
        f"SELECT meteringcode, {held_out('meteringcode')} FROM unmatched_codes"
    )
    assert_matches_sql(links.select("meteringcode", "held_out"), folder, codes_sql)
    meters = {
        melo
        for (melo,) in collect_rows(
            run_sql(folder, with_shared_definitions("FROM meters"))
        )
    }
    rows = collect_rows(links)
    assert all(
        melo in meters | {None} and 0 <= confidence <= 1
        for *_, melo, confidence in rows
    )
    if folder == large:
        reviews_sql = (
            "SELECT meteringcode, min(reviewed_melo) FROM crm_customers GROUP BY 1"
        )
        labels = dict(collect_rows(run_sql(folder, reviews_sql)))
        correct = [
            melo == (labels[code] if labels[code] in meters else None)
            for code, is_test, melo, _ in rows
            if is_test and labels[code] is not None
        ]
        assert len(correct) >= 100 and np.mean(correct) >= 0.85


def test_held_out_labels_do_not_leak_into_links(spark, messy):
    registry = Registry.in_folder(spark, messy)
    masked_label = when(~is_held_out("meteringcode"), col("reviewed_melo"))
    masked_customers = registry.customers.withColumn("reviewed_melo", masked_label)
    baseline_links, masked_links = (
        link_codes(customers, registry.connections, registry.raw_units)
        for customers in (registry.customers, masked_customers)
    )
    rounded = {"confidence": F.round("confidence", 6)}
    assert_rows(
        baseline_links.withColumns(rounded),
        collect_rows(masked_links.withColumns(rounded)),
    )


def test_storage_propensity(spark, folder, large):
    scores = predictions.storage_propensity(spark, folder)
    locations_sql = f"""
        SELECT sel, bool_or(kind = 'storage') AS has_storage, {held_out("sel")}
        FROM units WHERE trim(sel, ' ') <> '' GROUP BY sel HAVING bool_or(kind = 'solar')
    """
    assert_matches_sql(
        scores.drop("score"), folder, with_shared_definitions(locations_sql)
    )
    scores_pdf = scores.toArrow().to_pandas()
    assert scores_pdf.score.between(0, 1).all()
    if folder == large:
        test_pdf = scores_pdf[scores_pdf.held_out]
        n_pos = test_pdf.has_storage.sum()
        n_neg = (~test_pdf.has_storage).sum()
        mann_whitney_u = (
            test_pdf.score.rank()[test_pdf.has_storage].sum() - n_pos * (n_pos + 1) / 2
        )
        assert min(n_pos, n_neg) >= 200 and mann_whitney_u / (n_pos * n_neg) >= 0.68


def test_capacity_imputation(spark, folder, large):
    estimates = predictions.capacity_imputation(spark, folder)
    units_sql = f"""
        SELECT unit_id, if(kw > 0, kw, NULL)::DOUBLE AS known_kw, {held_out("unit_id")}
        FROM units WHERE kind = 'solar'
    """
    assert_matches_sql(
        estimates.drop("predicted_kw"), folder, with_shared_definitions(units_sql)
    )
    rows = collect_rows(estimates)
    assert all(0 < predicted < math.inf for *_, predicted in rows)
    if folder == large:
        errors = [
            abs(predicted / actual - 1)
            for _, actual, is_test, predicted in rows
            if is_test and actual
        ]
        assert len(errors) >= 1000 and np.median(errors) <= 0.085


def test_location_segments(spark, folder, large):
    segments = predictions.location_segments(spark, folder)
    locations_sql = """
        SELECT sel, sum(if(kind = 'solar' AND kw > 0, kw, 0))::DOUBLE AS solar_kw,
               sum(if(kind = 'storage' AND kw > 0, kw, 0))::DOUBLE AS storage_kw
        FROM units WHERE trim(sel, ' ') <> '' GROUP BY sel
    """
    assert_matches_sql(
        segments.drop("segment"), folder, with_shared_definitions(locations_sql)
    )
    segments_pdf = segments.toArrow().to_pandas()
    features = np.log1p(segments_pdf[["solar_kw", "storage_kw"]])
    centroids = features.groupby(segments_pdf.segment).mean()
    assert (
        segments_pdf.segment.isin(range(5)).all()
        and centroids.solar_kw.is_monotonic_increasing
    )
    if folder == large:
        sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_sq_distances = sq_distances[
            np.arange(len(segments_pdf)), segments_pdf.segment
        ]
        assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
        assert (
            assigned_sq_distances.sum()
            <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
        )


def test_every_town_spelling_is_resolved(spark, folder):
    towns = predictions.town_name_resolution(spark, folder).where("town <> ''")
    spellings_sql = """
        SELECT postcode, spelling, count(*) AS mentions
        FROM (SELECT fields[3] AS postcode, fields[4] AS spelling, town FROM units
              UNION ALL SELECT abn_plz, abn_ort, town FROM customers)
        WHERE town IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(
        towns.drop("town", "rule"), folder, with_shared_definitions(spellings_sql)
    )


def test_resolved_towns_match_manual_reviews(spark, large):
    reviews = spark.read.parquet(table_path(large, "town_reviews")).dropna(
        subset="reviewed_town"
    )
    towns = predictions.town_name_resolution(spark, large)
    join_condition = [
        reviews[column].eqNullSafe(towns[column]) for column in ("postcode", "spelling")
    ]
    resolved_accuracy, baseline_accuracy = (
        avg((name == reviews.reviewed_town).cast("int"))
        for name in (towns.town, towns.spelling)
    )
    accuracies = (
        reviews.join(towns, join_condition)
        .agg(resolved_accuracy, baseline_accuracy)
        .first()
    )
    assert accuracies[0] >= 0.85 > accuracies[1]


def test_town_resolution_merges_variants_but_not_distinct_towns(spark):
    # Synthetic towns, each with its mention count, expected canonical name and matching rule.
    cases = [
        ("01067", "Öderwiesen", 20, "Öderwiesen", "same"),
        ("01067", "OEDERWIESEN ", 2, "Öderwiesen", "spelling"),
        ("1067", "Öderwiesen OT Aue", 2, "Öderwiesen", "district"),
        ("01069", "Öderwisen", 1, "Öderwiesen", "typo"),
        (None, "öderwiesen", 1, "Öderwiesen", "spelling"),
        ("01067", "Ederwiesen", 15, "Ederwiesen", "same"),
        ("99084", "Öderwisen", 1, "Öderwisen", "same"),
    ]
    mentions = [case[:2] for case in cases for _ in range(case[2])]
    towns = resolve_towns(make_df(spark, "postcode string, spelling string", mentions))
    assert_rows(towns.select("postcode", "spelling", "mentions", "town", "rule"), cases)


def test_canonical_towns_replace_spellings_and_preserve_row_count(spark):
    # Synthetic towns, each with its expected canonical spelling.
    mappings = [
        ("01067", "Oederwiesen", "Öderwiesen"),
        (None, "öderwiesen", "Öderwiesen"),
    ]
    cases = [
        *mappings,
        mappings[0],
        ("99084", "Oederwiesen", "Oederwiesen"),
        ("01067", None, None),
    ]
    towns = make_df(spark, "postcode string, spelling string, town string", mappings)
    addresses = make_df(spark, "plz string, ort string, town string", cases)
    expected = [(postcode, town, town) for postcode, _, town in cases]
    assert_rows(with_canonical_towns(addresses, towns, "plz", "ort"), expected)


def test_town_resolution_changes_only_town_columns_in_address_agreement(spark, messy):
    baseline, resolved = (
        query(spark, messy).drop("abn_ort", "town_check")
        for query in (address_agreement, predictions.resolved_address_agreement)
    )
    assert_rows(resolved, collect_rows(baseline))


def test_town_resolution_reduces_mismatches(spark, typical):
    baseline_mismatches, resolved_mismatches = (
        query(spark, typical).where("town_check = 'differs'").count()
        for query in (address_agreement, predictions.resolved_address_agreement)
    )
    assert 0 < resolved_mismatches < baseline_mismatches
