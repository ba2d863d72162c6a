"""The twelve golden purchases through cleaning, features and the star schema."""

from decimal import Decimal

import pytest

from cartwheel.plans import cleaning, features, star
from cartwheel.sources import landing
from tests.golden import EXPECTED_CHURN, EXPECTED_FEATURES, EXPECTED_RFM, landing_frames


@pytest.fixture(scope="module")
def clean(spark):
    lines, files = landing_frames(spark)
    return cleaning.clean_transactions(landing.landed_purchases(lines, files)).cache()


@pytest.fixture(scope="module")
def rollup(clean):
    return features.customer_rollup(clean).cache()


def test_features_match_worked_values(rollup):
    got = {r.customer_id: r for r in features.customer_features(rollup).collect()}
    assert set(got) == set(EXPECTED_FEATURES)
    for cid, (clv, eng, loy, promo, et, ct, bucket, seg) in EXPECTED_FEATURES.items():
        r = got[cid]
        assert (r.clv_proxy, r.engagement_score, r.loyalty_score, r.promo_sensitivity_score) == (
            clv, Decimal(eng), Decimal(loy), Decimal(promo)), cid
        assert (r.engagement_tier, r.churn_risk_tier, r.frequency_bucket, r.rfm_segment) == (et, ct, bucket, seg), cid


def test_churn_scores_and_rfm(rollup):
    churn = {r.customer_id: r.churn_risk_score for r in features.churn_risk(rollup).collect()}
    assert churn == EXPECTED_CHURN
    rfm = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in features.rfm_scores(rollup).collect()}
    assert rfm == EXPECTED_RFM


def test_quartile_edges(rollup):
    edges = {r.measure: [r.q0, r.q1, r.q2, r.q3, r.q4] for r in features.quartile_edges(rollup).collect()}
    assert edges["previous_purchases"] == [1, 12.25, 23.5, 38.5, 51]
    assert edges["total_spend"] == [20, 32.5, 55, 85, 180]


def test_imputed_ratings_and_stored_decimals(clean):
    ratings = {r.customer_id: r.review_rating for r in clean.where("customer_id in (4, 10)").collect()}
    assert ratings[4] == pytest.approx(3.85) and ratings[10] == 4.75
    built = star.build_star(clean)
    stored = {r.purchase_amount_usd: r.review_rating for r in built.fact.collect()}
    assert stored[50] == Decimal("3.9") and stored[95] == Decimal("4.8")


def test_star_keys_follow_first_appearance(clean):
    built = star.build_star(clean)
    cust = [r.customer_id for r in built.dim_customer.orderBy("customer_sk").collect()]
    assert cust == [3, 1, 2, 9, 4, 5, 6, 7, 8, 10]
    prod = [(r.item_purchased, r.category) for r in built.dim_product.orderBy("product_sk").collect()]
    assert prod == [("Boots", "Footwear"), ("T-Shirt", "Clothing"), ("Scarf", "Accessories"),
                    ("Sandals", "Footwear"), ("Coat", "Outerwear"), ("Scarf", "Clothing")]
    loc = [(r.state, r.region) for r in built.dim_location.orderBy("location_sk").collect()]
    assert [s for s, _ in loc] == ["Texas", "New York", "Ohio", "Utah", "Guam", "Maine", "Oregon"]
    assert dict(loc)["Guam"] == "Other"
    nine = built.dim_customer.where("customer_id = 9").first()
    assert (nine.frequency_of_purchases, nine.freq_ordinal, nine.age_group) == (None, 0, "51+")


def test_fact_drops_unknown_season_and_keeps_dense_keys(clean):
    built = star.build_star(clean)
    fact = built.fact.collect()
    assert len(fact) == 11 and sum(r.purchase_amount_usd for r in fact) == 570
    assert sorted(r.transaction_sk for r in fact) == list(range(1, 12))
    dropped = built.dropped.collect()
    assert [(r.season, r.customer_id) for r in dropped] == [("Autumn", 8)]
