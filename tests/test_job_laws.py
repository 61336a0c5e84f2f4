"""Jobs without reference SQL, against a few lines of pandas or the laws that define their results."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feira.functions.text import clean_text_sql, terms_sql, tokens_sql
from feira.operators.stemming import load_rules, stem_tokens_sql
from feira.plans import customers, geo, late_delivery, model_reports, payments, profiling, review_text, sentiment
from feira.sources.tables import Market


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def within_rank(values, found, share):
    """Whether a value's rank is within 1 % of the wanted quantile's."""
    values = np.sort(np.asarray(values, float))
    low, high = np.searchsorted(values, float(found), "left") + 1, np.searchsorted(values, float(found), "right")
    wanted = math.ceil(share * len(values))
    return low <= high and low - 0.01 * len(values) <= wanted <= high + 0.01 * len(values)


@pytest.mark.parametrize("k", [1, 5])
def test_every_point_is_nearest_to_the_mean_of_its_cluster(spark, folder, k):
    if k == 1:
        rows = {r.k: r.wcss for r in geo.kmeans_elbow(Market(spark, folder).geolocation, 1, 3).collect()}
        points = geo.cluster_points(Market(spark, folder).geolocation).select("lat", "lng").toPandas()
        assert rows[1] == pytest.approx(((points - points.mean()) ** 2).to_numpy().sum()) and 0 <= max(rows[2], rows[3]) <= rows[1]
        return
    found = geo.kmeans_assign_job(spark, folder).toPandas()
    centres = found.groupby("cluster")[["centre_lat", "centre_lng"]].first()
    assert len(centres) == k
    assert np.allclose(found.groupby("cluster")[["lat", "lng"]].mean().to_numpy(), centres.to_numpy(), rtol=1e-6)
    far = ((found[["lat", "lng"]].to_numpy()[:, None] - centres.to_numpy()[None]) ** 2).sum(axis=2)
    assert np.allclose(far.min(axis=1), far[np.arange(len(found)), found["cluster"]])


def test_moving_centres_are_an_error(spark, folder):
    with pytest.raises(RuntimeError):
        geo.fit_kmeans(geo.cluster_points(Market(spark, folder).geolocation), 5, 1, most_iterations=1)


def test_sketches_stay_within_their_error(spark, folder):
    rows = table(folder, "payments").drop_duplicates(["order_id", "payment_sequential"])
    for r in payments.approx_payment_quantiles_job(spark, folder).collect():
        own = rows.loc[rows.payment_type == r.payment_type, "payment_value"]
        assert r.n_rows == len(own) and all(within_rank(own, v, q) for v, q in ((r.p50, .5), (r.p90, .9), (r.p99, .99)))
    orders = table(folder, "shop_orders").drop_duplicates("order_id").query("order_status == 'delivered'").merge(table(folder, "buyers"), on="customer_id")
    bought, brought = orders.order_purchase_timestamp, orders.order_delivered_customer_date
    days = (brought.dt.normalize() - bought.dt.normalize()).dt.days
    for r in geo.approx_delivery_days_by_state_job(spark, folder).collect():
        own = days[(orders.customer_state == r.customer_state) & brought.notna()]
        assert r.n_orders == len(own) and within_rank(own, r.p50, .5) and within_rank(own, r.p90, .9)
    exact = orders.groupby([bought.dt.year, bought.dt.month]).customer_unique_id.agg(["size", "nunique"])
    for r in geo.approx_distinct_buyers_by_month_job(spark, folder).collect():
        n, buyers = exact.loc[(r.purchase_year, r.purchase_month)]
        assert r.n_orders == n and abs(r.approx_buyers - buyers) <= 0.05 * buyers


def test_point_sample_is_bounded_and_repeatable(spark, folder):
    m = Market(spark, folder)
    rows = table(folder, "payments").drop_duplicates()
    found = payments.point_sample_job(spark, folder).toPandas()
    counts = rows.payment_type.value_counts()
    assert found.payment_type.value_counts().to_dict() == counts.clip(upper=200).to_dict()
    assert len(found.merge(rows, on=list(found.columns))) == len(found) == len(found.drop_duplicates())
    m.payments.repartition(7).write.parquet(path := f"{spark.conf.get('spark.sql.warehouse.dir')}/{os.path.basename(folder)}/payments.parquet")
    again = payments.point_sample_job(spark, os.path.dirname(path)).toPandas()
    assert set(map(tuple, again.to_numpy())) == set(map(tuple, found.to_numpy()))


def density_by_hand(values):
    values = np.asarray(values, float)
    h = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 100)
    return x, np.exp(-((x[:, None] - values) / h) ** 2 / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))


def test_densities(spark, folder):
    products = table(folder, "products")
    found = profiling.feature_density_job(spark, folder).toPandas()
    for feature, own in found.groupby("feature"):
        x, density = density_by_hand(products[feature].dropna())
        own = own.sort_values("point")
        assert np.allclose(own.x, x) and np.allclose(own.density, density)
    assert set(found.feature) == set(profiling.PRODUCT_MEASURES)
    scores = model_reports.score_density_job(spark, folder).toPandas().sort_values(["label", "point"])
    for _, own in scores.groupby("label"):
        assert len(own) == 100 and np.trapezoid(own.density, own.x) == pytest.approx(1, abs=0.02)


def test_top_correlations(spark, folder):
    found = profiling.top_correlations_job(spark, folder).collect()
    numbers = table(folder, "products").select_dtypes("number").astype(float)
    exact = numbers.corr()
    ranked = sorted(exact["product_weight_g"].drop("product_weight_g").items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert {r.feature_a: r.rank_a for r in found} == {"product_weight_g": 0, **{name: i for i, (name, _) in enumerate(ranked, 1)}}
    assert all(r.corr == pytest.approx(exact.loc[r.feature_a, r.feature_b], abs=1e-6) for r in found)


def test_zip_reference(spark, folder):
    raw = table(folder, "geolocation").astype({"geolocation_lat": float, "geolocation_lng": float})
    raw.columns = ["zip", "lat", "lng", "city", "state"]
    bare = raw.city.str.normalize("NFKD").str.replace(r"[̀-ͯ]", "", regex=True).str.lower().str.split().str.join(" ")
    found = {r.zip_code_prefix: r for r in geo.zip_reference_job(spark, folder).collect()}
    assert found.keys() == set(raw.zip)
    for key, own in raw.assign(city=bare).groupby("zip"):
        points = own[["lat", "lng"]].drop_duplicates()
        inside = points[points.lat.between(-34, 6) & points.lng.between(-74, -34)]
        usual = lambda c: min(own[c].value_counts().items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert (found[key].n_points, found[key].city, found[key].state) == (len(points), usual("city"), usual("state"))
        assert found[key].lat == (pytest.approx(inside.lat.mean()) if len(inside) else None)


def test_dashboard_headline(spark, folder):
    (row,) = customers.dashboard_headline_job(spark, folder).collect()
    counts = {r.order_count: r.n_customers for r in customers.repeat_purchase_distribution_job(spark, folder).collect()}
    assert (row.customers_one, row.customers_two) == (counts.get(1, 0), counts.get(2, 0))
    assert row.order_size_ytd == pytest.approx(float(row.revenue_ytd) / row.orders_ytd)


def stem_by_hand(word, rules):
    def run(step, w):
        for r in rules[step]:
            if w.endswith(r.suffix) and len(w) - len(r.suffix) >= r.min_stem and w not in r.exceptions:
                return w[:len(w) - len(r.suffix)] + r.replacement, True
        return w, False
    if word.endswith("s"):
        word, _ = run(0, word)
    if word.endswith("a"):
        word, _ = run(1, word)
    word = run(2, run(3, word)[0])[0]
    for step in (4, 5, 6):
        word, changed = run(step, word)
        if changed:
            break
    return word


def test_stems_terms_ngrams_and_weights(spark, folder):
    rules = defaultdict(list)
    for r in sorted(Market(spark, folder).stem_rules.collect(), key=lambda r: (r.step, r.position)):
        rules[r.step].append(r)
    tokens = {(r.review_id, r.order_id): r.tokens for r in review_text.remove_stopwords_job(spark, folder).collect()}
    stems = {(r.review_id, r.order_id): r.stems for r in review_text.stem_review_tokens_job(spark, folder).collect()}
    assert stems == {key: [stem_by_hand(w, rules) for w in own] for key, own in tokens.items()}
    counts = {(r.review_id, r.order_id, r.term): r.n_occurrences for r in review_text.document_term_counts_job(spark, folder).collect()}
    assert counts == {(*key, term): n for key, own in stems.items() for term, n in Counter(own).items()}

    score = {(r.review_id, r.order_id): r.review_score for r in Market(spark, folder).order_reviews.collect()}
    grams = Counter()
    for key, own in tokens.items():
        label = "positive" if score[key] >= 4 else "negative"
        grams.update((label, n, " ".join(own[i:i + n])) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    found = review_text.review_ngram_counts_job(spark, folder).collect()
    assert {(r.label, r.n, r.ngram): r.n_occurrences for r in found} == grams
    for group, own in pd.DataFrame(found, columns=["label", "n", "ngram", "count", "rank"]).groupby(["label", "n"]):
        ordered = sorted(zip(-own["count"], own["ngram"].str.encode("utf-8"), own["rank"]))
        assert [rank for *_, rank in ordered] == list(range(1, len(own) + 1)), group


def test_tfidf_weights(spark, folder):
    m = Market(spark, folder)
    terms = terms_sql(stem_tokens_sql(tokens_sql(clean_text_sql(f"`{review_text.MESSAGE}`")), load_rules(m.stem_rules)))
    docs = {(r[0], r.label): Counter(r.terms) for r in
            review_text.label_reviews(m.order_reviews).select(review_text.MESSAGE, "label", F.expr(terms).alias("terms")).collect()}
    df, total = Counter(t for own in docs.values() for t in own), sum(docs.values(), Counter())
    kept = sorted((t for t in df if 7 <= df[t] <= 0.8 * len(docs)), key=lambda t: (-total[t], t.encode()))[:300]
    idf = {t: math.log((1 + len(docs)) / (1 + df[t])) + 1 for t in kept}
    expected = {}
    for key, own in docs.items():
        weights = {t: n * idf[t] for t, n in own.items() if t in idf}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        expected |= {(*key, t): w / norm for t, w in weights.items()}
    found = {(r[0], r.label, r.term): r.weight for r in review_text.review_tfidf_job(spark, folder).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(w) for k, w in expected.items())


def test_sentiment_gap_pairs_categories_by_name(spark):
    rows = [("own", "a", 10, .5), ("own", "b", 10, .9), ("own", "only_own", 5, .1), ("external", "a", 3, .2), ("external", "beta", 1, 1.0),
            ("external", "b", 3, .6), ("external", "other", 9, .9)]
    means = spark.createDataFrame(rows, "source string, category string, n_reviews long, mean_sentiment double")
    names = spark.createDataFrame([("a", "A")], "product_category_name string, product_category_name_english string")
    found = {r.category: r for r in sentiment.sentiment_gap(means, names, {"beta": "b"}, k=1).collect()}
    assert found.keys() == {"a", "b"}
    assert found["b"].external_mean == pytest.approx(.7) and found["a"].gap == pytest.approx(-.3)
    assert (found["a"].rank_best, found["a"].rank_worst, found["a"].is_best, found["a"].is_worst) == (1, 2, True, False)
    assert found["a"].category_english == "A" and found["b"].category_english == "b" and found["b"].gap_max == pytest.approx(-.2)


def test_late_orders_are_predicted_from_what_is_known_at_purchase(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = late_delivery.predict_late_delivery_job(spark, folder).toPandas()
    assert found.late_probability.between(0, 1).all()
    late, punctual = (np.sort(found.late_probability[found.is_late == y]) for y in (1, 0))
    below = (np.searchsorted(punctual, late, "left") + np.searchsorted(punctual, late, "right")) / 2
    assert len(late) >= 200 and below.mean() / len(punctual) > 0.7


def test_without_late_orders_nothing_is_likely_late(spark, folder):
    m = Market(spark, folder)
    known = late_delivery.orders_at_purchase(m).where("is_late = 0")
    assert late_delivery.fit_late_delivery(known) is None
