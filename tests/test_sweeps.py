"""Backlogs, reply times, spelling and film tastes against SQL, brute force and a held-out part."""

import random

import pytest

from rowsmith.plans import claims, recommendations, records, text
from tests.compare import assert_same, data_dir

JOBS = [
    (claims.provider_peak_open_claims_job, claims.PROVIDER_PEAK_OPEN_CLAIMS_SQL),
    (records.packet_reply_times_job, records.PACKET_REPLY_TIMES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_sql(spark, job, sql, scale):
    assert assert_same(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0


def test_replies_within_one_connection(spark):
    # Made-up packets: a to b, b to a, and one that a sends itself.
    rows = [("00:00:01.000000", "a", "b"), ("00:00:01.000000", "b", "a"), ("00:01:02.000000", "b", "a"),
            ("00:01:02.500000", "b", "a"), ("00:01:03.000000", "a", "b"), ("00:00:01.000000", "c", "c"),
            ("00:00:01.000001", "c", "c"), ("24:00:00.000000", "a", "b"), ("09:00:00.000000", None, "b")]
    packets = spark.createDataFrame([(*r, None) for r in rows], "column0 string, column1 string, column2 string, label long")
    got = {tuple(r)[:3]: tuple(r)[4:] for r in records.packet_reply_times(packets).collect()}
    assert got == {
        rows[0]: (None,) * 3, rows[1]: (None,) * 3, rows[2]: (rows[0][0], 61_000_000, True),
        rows[3]: (rows[0][0], 61_500_000, False), rows[4]: (rows[3][0], 500_000, True), rows[5]: (None,) * 3,
        rows[6]: (rows[5][0], 1, True), rows[7]: (None,) * 3, rows[8]: (None,) * 3,
    }


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_suggestions_equal_brute_force(spark):
    rng = random.Random(6)
    letters = ["a", "b", "é", "\U0001f642", " "]
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 4))) for _ in range(150)]
    tokens = [w for w in words for _ in range(rng.choice([1, 1, 2, 15, 40]))]
    docs = spark.createDataFrame([(1, ",".join(tokens)), (2, None), (3, "")], "id long, words string")
    lookup = ["ab", "aab", "never", None, "", "ab"]
    got = {r.word: tuple(r)[1:] for r in text.spelling_suggestions(docs, spark.createDataFrame([(w,) for w in lookup], "word string")).collect()}
    known = {w: tokens.count(w) for w in {*tokens, *lookup} if w}
    expected = {}
    for word, n in known.items():
        near = [(-m, other) for other, m in known.items() if m and one_edit(word, other)]
        if near and -min(near)[0] >= 10 * n:
            expected[word] = (n, min(near)[1], -min(near)[0])
    assert got == expected and len(got) > 5


def test_wide_ratings(spark, odd_dir):
    wide = records.viewer_ratings_wide_job(spark, odd_dir)
    pivot = {r.name: r.ratings for r in records.viewer_title_pivot_job(spark, odd_dir).collect()}
    rows = wide.collect()
    assert len(rows) == len(pivot)
    for r in rows:
        assert {t: v for t, v in zip(wide.columns[1:], r[1:]) if v is not None} == {
            t: v for t, v in pivot[r.name].items() if v is not None
        }


def test_tastes_are_learned_and_recommended(spark, scratch):
    # Made-up ratings: half of the viewers like the titles that the other half dislikes.
    rng = random.Random(9)
    titles = [f"film {k}" for k in range(40)]
    rows = []
    for viewer in range(300):
        seen = rng.sample(range(40), 15)
        rows.append((f"v{viewer}", [(titles[k], 3.0 + (1 if (k + viewer) % 2 else -1) + rng.gauss(0, 0.3)) for k in seen]))
    rows += [("new", [("film 1", None), (None, 2.0)]), ("none", None), ("one", [*[("film 2", 4.0)] * 5, ("unseen", 3.0)])]
    ratings = spark.createDataFrame(rows, "name string, movieRatings array<struct<movieName:string,rating:double>>")
    held = recommendations.viewer_rating_prediction(ratings, scratch).collect()
    assert len(held) == 300 * 3 + 1 and all(r.predicted_rating is not None for r in held)
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report.error < 0.6 < 0.9 < report.baseline_error
    rated = {(name, title) for name, films in rows for title, _ in films or []}
    offers = spark.read.parquet(f"{scratch}/recommendations").collect()
    assert len(offers) == 301 * 3 and not any((r.name, r.movieName) in rated for r in offers)
    liked = [(int(r.movieName[5:]) + int(r.name[1:])) % 2 for r in offers if r.name != "one" and r.movieName != "unseen"]
    assert sum(liked) > 0.95 * len(liked)


def test_real_ratings_are_no_worse_than_title_means(spark, tiny_dir, scratch):
    ratings = spark.read.parquet(f"{tiny_dir}/viewer_ratings.parquet")
    recommendations.viewer_rating_prediction(ratings, scratch)
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report.error <= 1.02 * report.baseline_error
